"""Declared schemas of the workload tables.

Jobs read with these schemas instead of inferring types, so a drifted file fails
loudly at the scan instead of changing a feature's type downstream.
"""

from __future__ import annotations

from pyspark.sql import types as T

S, I, L, D = T.StringType(), T.IntegerType(), T.LongType(), T.DoubleType()


def _fields(*pairs):
    return T.StructType([T.StructField(n, t, True) for n, t in pairs])


def _card_columns(with_label: bool):
    cols = [("TransactionID", L)]
    if with_label:
        cols.append(("isFraud", I))
    cols += [
        ("TransactionDT", L), ("TransactionAmt", D), ("ProductCD", S),
        ("card1", I), ("card2", D), ("card3", D), ("card4", S), ("card5", D), ("card6", S),
        ("addr1", D), ("addr2", D), ("dist1", D), ("dist2", D),
        ("P_emaildomain", S), ("R_emaildomain", S),
    ]
    cols += [(f"C{i}", D) for i in range(1, 15)]
    cols += [(f"D{i}", D) for i in range(1, 16)]
    cols += [(f"M{i}", S) for i in range(1, 10)]
    cols += [(f"V{i}", D) for i in range(1, 25)]
    return cols


# Identity columns: numeric ids are doubles, the rest are text.
_ID_TEXT = {12, 15, 16, 23, 27, 28, 29, 30, 31, 33, 34, 35, 36, 37, 38}


def _identity_columns():
    cols = [("TransactionID", L)]
    cols += [(f"id_{i:02d}", S if i in _ID_TEXT else D) for i in range(1, 39)]
    cols += [("DeviceType", S), ("DeviceInfo", S)]
    return cols


SCHEMAS: dict[str, T.StructType] = {
    "daily_sales": _fields(
        ("date", S), ("date_block_num", I), ("shop_id", I), ("item_id", I),
        ("item_price", D), ("item_cnt_day", D),
    ),
    "shop_catalog": _fields(("shop_name", S), ("shop_id", I)),
    "item_categories": _fields(("item_category_name", S), ("item_category_id", I)),
    "item_catalog": _fields(("item_name", S), ("item_id", I), ("item_category_id", I)),
    "forecast_requests": _fields(("ID", I), ("shop_id", I), ("item_id", I)),
    "card_txn_train": _fields(*_card_columns(True)),
    "card_txn_test": _fields(*_card_columns(False)),
    "card_identity": _fields(*_identity_columns()),
    "learner_events": _fields(
        ("event_id", S), ("game_session", S), ("timestamp", T.TimestampType()),
        ("event_data", S), ("installation_id", S), ("event_count", I), ("event_code", I),
        ("game_time", L), ("title", S), ("type", S), ("world", S),
    ),
    "learner_labels": _fields(
        ("game_session", S), ("installation_id", S), ("title", S), ("accuracy_group", I),
    ),
    "excerpts": _fields(
        ("id", S), ("url_legal", S), ("license", S), ("excerpt", S),
        ("target", D), ("standard_error", D),
    ),
}

C_COLUMNS = [f"C{i}" for i in range(1, 15)]
D_COLUMNS = [f"D{i}" for i in range(1, 16)]
M_COLUMNS = [f"M{i}" for i in range(1, 10)]


def schema_of(name: str) -> T.StructType:
    return SCHEMAS[name]
