"""Property: export then load gives back the same multiset of rows, for any text."""

from __future__ import annotations

import datetime as _dt
import decimal
import os
import uuid

from hypothesis import HealthCheck, assume, given, settings
from hypothesis import strategies as st

from dockyard.sinks.export import export_table
from dockyard.sinks.sink import Sink
from dockyard.sources.formats import NULL_MARKER
from dockyard.sources.load import load_table
from helpers import ROWS_DDL, assert_same_rows

# Text drawn from characters that trouble CSV: separators, quotes, line ends, blanks, non-ASCII.
text = st.one_of(
    st.none(),
    st.text(alphabet=st.sampled_from(list('ab ,"\'\n\r\t\\;ü☕é') + [" "]), max_size=12),
)
money = st.one_of(st.none(), st.decimals(min_value=-10**6, max_value=10**6, places=2, allow_nan=False))
day = st.one_of(st.none(), st.dates(min_value=_dt.date(1970, 1, 1), max_value=_dt.date(2100, 12, 31)))
moment = st.one_of(st.none(), st.datetimes(min_value=_dt.datetime(1970, 1, 1), max_value=_dt.datetime(2100, 1, 1)))
row = st.tuples(st.one_of(st.none(), st.integers(-2**62, 2**62)), text, money, day, moment)


@settings(max_examples=12, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(rows=st.lists(row, min_size=1, max_size=25), fmt=st.sampled_from(["csv", "json"]))
def test_export_then_load_round_trips(spark, database, scratch, rows, fmt):
    assume(all(r[1] != NULL_MARKER for r in rows))
    rows = [(i, t, None if m is None else decimal.Decimal(m), d, ts) for i, t, m, d, ts in rows]
    df = spark.createDataFrame(rows + rows[:2], ROWS_DDL)
    folder = os.path.join(scratch, uuid.uuid4().hex)
    export_table(df.repartition(3), Sink.files(fmt, folder))
    loaded = load_table(spark, folder, f"{database}.p_{uuid.uuid4().hex[:8]}", format=fmt, schema=ROWS_DDL)
    assert_same_rows(loaded, df)
