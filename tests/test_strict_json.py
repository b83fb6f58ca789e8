"""Only whole, well-formed JSON counts; the payloads here are damaged on purpose for the test."""

from __future__ import annotations

import datetime as dt

import pytest
from tickstream.sources.decode import decode_trade_records, is_json_object

TRADE = '{"ticker":"A","price":1.5,"volume":3,"trade_timestamp":5,"received_at":6}'
ELEMENT = '{"c":null,"p":1.5,"s":"A","t":5,"v":3}'
FRAME = '{"data":[' + ELEMENT + '],"type":"trade"}'
ARTICLE = '{"category":"c","datetime":5,"headline":"h","id":7,"image":"","related":"A","source":"s","summary":"t","url":"u"}'

AROUND = ["%s trailing", "%s] trailing", "%s,{}", "%s %s", "[%s", "x%s", "%s}", '"%s"']


@pytest.mark.parametrize("damage", AROUND)
def test_text_around_a_record_makes_all_fields_null(spark, damage):
    value = damage.replace("%s", TRADE)
    row = spark.createDataFrame([(0, 1, value.encode())], "partition int, offset long, value binary")
    assert set(decode_trade_records(row).first()[2:]) == {None}
    assert not row.select(is_json_object(row["value"])).first()[0]
