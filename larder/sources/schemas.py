"""Declared schemas of the input tables.

Every job reads its inputs with these schemas instead of inferring them, so a
file with a drifted type fails loudly at the scan rather than producing
silently different results downstream.
"""

from __future__ import annotations

from pyspark.sql import types as T

_L, _S, _D, _I = T.LongType(), T.StringType(), T.DoubleType(), T.IntegerType()
_TS = T.TimestampNTZType()


def _schema(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


SCHEMAS: dict[str, T.StructType] = {
    "us_cities": _schema(("city_name", _S), ("state_abbr", _S), ("geo_location", _S)),
    "supplier_info": _schema(
        ("supplier_id", _L), ("supplier_name", _S), ("supplier_city", _S), ("supplier_state", _S)
    ),
    "recipe_tags": _schema(("tag_id", _L), ("tag_property", _S)),
    "customer_data": _schema(
        ("customer_id", _L), ("first_name", _S), ("last_name", _S), ("email", _S)
    ),
    "customer_address": _schema(
        ("address_id", _L), ("customer_id", _L), ("customer_city", _S), ("customer_state", _S)
    ),
    "customer_survey": _schema(("customer_id", _L), ("tag_id", _L), ("is_active", T.BooleanType())),
    "recipe": _schema(
        ("recipe_id", _L), ("recipe_name", _S), ("tag_list", T.ArrayType(_S, True))
    ),
    "partner_recipe": _schema(
        ("partner_recipe_id", _L), ("recipe_name", _S), ("tag_list", T.ArrayType(_S, True))
    ),
    "website_activity": _schema(
        ("event_id", _L), ("session_id", _S), ("event_timestamp", _TS), ("event_details", _S)
    ),
    "customer": _schema(
        ("c_custkey", _L), ("c_name", _S), ("c_nationkey", _I), ("c_acctbal", _D),
        ("c_mktsegment", _S),
    ),
    "orders": _schema(
        ("o_orderkey", _L), ("o_custkey", _L), ("o_orderstatus", _S), ("o_totalprice", _D),
        ("o_orderdate", _TS), ("o_orderpriority", _S),
    ),
    "lineitem": _schema(
        ("l_orderkey", _L), ("l_partkey", _L), ("l_suppkey", _L), ("l_linenumber", _I),
        ("l_quantity", _D), ("l_extendedprice", _D), ("l_discount", _D), ("l_tax", _D),
        ("l_returnflag", _S), ("l_linestatus", _S), ("l_shipdate", _TS),
    ),
}
