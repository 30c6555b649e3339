import datetime as dt

import pytest
from jornada.operators.temporal import SPAN_DAYS, deal_by_days, expand_days
from tests.compare import rows_of_spark


def moved_before_days(df, capsys) -> bool:
    """Whether no row is moved any more once ranges have become rows per day."""
    df.explain()
    plan = capsys.readouterr().out
    return "Exchange" not in plan[:plan.index("Generate explode(")]


def test_partners_move_once_for_each_span_of_days(spark):
    day = lambda d: dt.date(2024, 1, 1) + dt.timedelta(days=d)
    ranges = spark.createDataFrame([(1, day(0), day(99)), (2, day(5), day(5))], "id long, first_day date, last_day date")
    dealt = deal_by_days(ranges)
    assert dealt.count() <= 100 / SPAN_DAYS + 2
    assert rows_of_spark(expand_days(dealt)) == rows_of_spark(expand_days(ranges))
