"""Property checks of the column expressions against plain Python."""

from __future__ import annotations

import datetime as dt
import html

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from wellspring.functions import expressions as E

UTC = dt.timezone.utc

instants = st.datetimes(min_value=dt.datetime(1900, 1, 1), max_value=dt.datetime(2099, 12, 31)).map(
    lambda d: d.replace(microsecond=d.microsecond // 1000 * 1000)
)
offsets = st.integers(min_value=-12 * 60, max_value=14 * 60).map(lambda m: m - m % 15)


def _render(d: dt.datetime, style: int, offset_min: int) -> tuple[str, dt.datetime | None]:
    """A delivered time text and the UTC instant it stands for."""
    if style == 0:
        return d.strftime("%Y-%m-%d"), d.replace(hour=0, minute=0, second=0, microsecond=0)
    if style == 1:
        return d.strftime("%Y-%m-%d %H:%M"), d.replace(second=0, microsecond=0)
    if style == 2:
        return d.strftime("%Y-%m-%dT%H:%M:%S"), d.replace(microsecond=0)
    if style == 3:
        return d.strftime("%Y-%m-%dT%H:%M:%S.") + f"{d.microsecond // 1000:03d}", d
    if style == 4:
        tz = dt.timezone(dt.timedelta(minutes=offset_min))
        local = d.replace(microsecond=0)
        text = local.strftime("%Y-%m-%dT%H:%M:%S") + local.replace(tzinfo=tz).strftime("%z")[:3] + ":" + \
            local.replace(tzinfo=tz).strftime("%z")[3:]
        return text, local.replace(tzinfo=tz).astimezone(UTC).replace(tzinfo=None)
    epoch = int(d.replace(tzinfo=UTC).timestamp() * 1000)
    return str(epoch), dt.datetime(1970, 1, 1) + dt.timedelta(milliseconds=epoch)


@settings(max_examples=25, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(st.tuples(instants, st.integers(0, 5), offsets), min_size=1, max_size=40))
def test_utc_instant_and_day_match_python(spark, cases):
    rows = []
    expected = []
    for i, (d, style, off) in enumerate(cases):
        text, want = _render(d, style, off)
        rows.append((i, text))
        expected.append((i, want, want.date()))
    df = spark.createDataFrame(rows, "i int, observed string")
    out = df.select("i", E.utc_instant(F.col("observed")).alias("t")).select(
        "i", "t", E.utc_date(F.col("t")).alias("d")
    )
    got = sorted((r.i, r.t, r.d) for r in out.collect())
    assert got == expected


flag = st.one_of(st.none(), st.just(""), st.just("None"), st.text(alphabet="AEPSVe01 ", min_size=1, max_size=3))


@settings(max_examples=25, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(st.one_of(st.none(), st.lists(flag, max_size=5)), min_size=1, max_size=30))
def test_join_flags_matches_python(spark, flag_lists):
    def reference(flags):
        if flags is None:
            return None
        kept = [f for f in flags if f is not None and f != "" and f != "None"]
        return " ".join(kept) or None

    df = spark.createDataFrame(list(enumerate(flag_lists)), "i int, flags array<string>")
    got = [r.q for r in df.select("i", E.join_flags(F.col("flags")).alias("q")).orderBy("i").collect()]
    assert got == [reference(f) for f in flag_lists]


entity_text = st.lists(
    st.sampled_from(["&amp;", "&lt;", "&gt;", "&quot;", "&#39;", "&#x41;", "&#233;", "&#38;lt;", "&", ";", "a", "B",
                     " ", "&amp;amp;", "&nbsp;", "#"]),
    max_size=12,
).map("".join)


@settings(max_examples=25, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(entity_text, min_size=1, max_size=20))
def test_html_unescape_matches_python_for_supported_entities(spark, texts):
    def reference(t):
        # Python decodes &nbsp; too; keep it as text, as the cleaner does
        return html.unescape(t.replace("&nbsp;", "\\x00")).replace("\\x00", "&nbsp;")

    df = spark.createDataFrame(list(enumerate(texts)), "i int, t string")
    got = [r.u for r in df.select("i", E.html_unescape(F.col("t")).alias("u")).orderBy("i").collect()]
    assert got == [reference(t) for t in texts]
