"""Record validation and parsing on hand-written payloads, one per rule and edge."""

from __future__ import annotations

from decimal import Decimal

import pytest

from tradeflow.operators import records
from tradeflow.schema import RAW_RECORD

GOOD_ID = "5e3d66ab-af71-4ff5-8e6a-aced5129ddb3"


def _payload(**fields) -> str:
    base = {"stock": '"QAX"', "trade_id": f'"{GOOD_ID}"', "price": "150.10", "quantity": "7",
            "trade_type": '"buy"', "trade_date": '"2026-03-02"', "trade_time": '"10:00:00"'}
    base.update(fields)
    return "{" + ", ".join(f'"{k}": {v}' for k, v in base.items() if v is not ...) + "}"


# Invented payloads for the test: each is (value bytes, expected reason, expected fields).
CASES = [
    (_payload(), None, {"price": Decimal("150.10"), "quantity": 7, "trade_type": "buy"}),
    (_payload(price="150.125"), None, {"price": Decimal("150.13")}),
    (_payload(price="-3.105"), None, {"price": Decimal("-3.11")}),
    (_payload(price="1.5e2"), None, {"price": Decimal("150.00")}),
    (_payload(price="99999999.994"), None, {"price": Decimal("99999999.99")}),
    (_payload(price="99999999.995"), "bad_type", {}),
    (_payload(price='"150.00"'), "bad_type", {}),
    (_payload(price="null"), None, {"price": None}),
    (_payload(price=...), None, {"price": None}),
    (_payload(quantity="2.5"), "bad_type", {}),
    (_payload(quantity='"7"'), "bad_type", {}),
    (_payload(quantity="2147483648"), "bad_type", {}),
    (_payload(quantity="-2147483648"), None, {"quantity": -2147483648}),
    (_payload(quantity="0"), None, {"quantity": 0}),
    (_payload(stock="5"), "bad_type", {}),
    (_payload(trade_time="true"), "bad_type", {}),
    (_payload(stock="5", trade_date=...), "bad_type", {}),
    (_payload(trade_date=...), "missing_key", {}),
    (_payload(trade_type="null"), "missing_key", {}),
    (_payload(stock=..., Stock='"QAX"'), "missing_key", {}),
    (_payload(trade_id='"{' + GOOD_ID + '}"'), "bad_id", {}),
    (_payload(trade_id='"not-a-uuid"'), "bad_id", {}),
    (_payload(trade_id='"' + GOOD_ID.upper() + '"'), None, {"trade_id": GOOD_ID.upper()}),
    (_payload(trade_date='"2026-3-5"'), "bad_date", {}),
    (_payload(trade_date='"2026-02-30"'), "bad_date", {}),
    (_payload(trade_date='"05/03/2026"'), "bad_date", {}),
    (_payload(trade_time='"24:00:00"'), "bad_time", {}),
    (_payload(trade_time='"9:05:00"'), "bad_time", {}),
    (_payload(trade_time='"10:00:00.5"'), "bad_time", {}),
    (_payload(trade_time="null"), None, {"trade_time": None}),
    (_payload(trade_time=...), None, {"trade_time": None}),
    (_payload(stock='" qax "', trade_type='"HOLD"'), None, {"stock": " qax ", "trade_type": "HOLD"}),
    (_payload(stock='""'), None, {"stock": ""}),
    (_payload(venue='"XNQA"', note='"' + "x" * 25000 + '"'), None, {"stock": "QAX"}),
    ("not json", "not_json", {}),
    ("[1, 2]", "not_json", {}),
    ("{}", "missing_key", {}),
    ("", "not_json", {}),
    (None, "not_json", {}),
    ('{"stock": "QA', "not_json", {}),
    (_payload() + " " + _payload(), "not_json", {}),
    (b"\xff\xfe" + _payload().encode(), "not_json", {}),
    ("  " + _payload() + "\n", None, {"stock": "QAX"}),
]


@pytest.fixture(scope="module")
def parsed(spark):
    rows = []
    for i, (value, _, _) in enumerate(CASES):
        raw = value.encode() if isinstance(value, str) else value
        rows.append((0, i, "trades", None, bytearray(raw) if raw is not None else None, None))
    df = spark.createDataFrame(rows, RAW_RECORD)
    out = {r["msg_offset"]: r for r in records.parse_records(df).collect()}
    assert len(out) == len(CASES)
    return out


@pytest.mark.parametrize("i", range(len(CASES)))
def test_reason_and_fields(parsed, i):
    _, reason, fields = CASES[i]
    row = parsed[i]
    assert row["reject_reason"] == reason
    if reason is None:
        for name, want in fields.items():
            assert row[name] == want, name
    else:
        assert all(row[c] is None for c in ("stock", "trade_id", "price", "quantity", "trade_type",
                                            "trade_date", "trade_time"))


def test_dated_records_keep_any_string_date(spark):
    rows = [(0, 0, "t", None, bytearray(_payload(trade_date='"2026-02-30"').encode()), None),
            (0, 1, "t", None, bytearray(_payload(trade_date="20260302").encode()), None),
            (0, 2, "t", None, bytearray(_payload(trade_date=...).encode()), None),
            (0, 3, "t", None, bytearray(b'{"trade_date": "05/03/2026", "price": "x"}'), None)]
    df = spark.createDataFrame(rows, RAW_RECORD)
    got = {r["msg_offset"]: r for r in records.normalize_dates(records.dated_records(df)).collect()}
    assert sorted(got) == [0, 3]
    assert got[0]["trade_day"] is None and got[0]["trade_date_text"] is None
    assert got[3]["trade_day"] is None
