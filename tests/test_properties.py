"""Properties of the dedup over random inputs and random batch splits."""

import json
import tempfile

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

DAY0 = 1585699200000  # 2020-04-01T00:00:00Z

record = st.tuples(st.sampled_from(["a", "b", "c", "", "A", "a "]), st.integers(0, 3), st.integers(0, 23))


def _rows(recs):
    rows = []
    for offset, (mid, day, hour) in enumerate(recs):
        ts = DAY0 + day * 86_400_000 + hour * 3_600_000 + offset
        rows.append(("app_start", offset % 3, offset, json.dumps({"common": {"mid": mid}, "ts": ts})))
    return rows


_ALPHABET = st.sampled_from(list("Red rEd-red, café CAFÉ 红 7 x_yéé \t!'"))


@settings(max_examples=5, deadline=None, suppress_health_check=list(HealthCheck))
@given(st.lists(st.text(_ALPHABET, max_size=30), min_size=1, max_size=60), st.sampled_from(["red", "café", "7 x", "红"]))
def test_token_match_and_highlight_equal_python(spark, names, text):
    import re

    from pyspark.sql import functions as F

    from daypulse.functions import text as textfn
    from daypulse.operators import search

    def py_tokens(s):
        return [t.lower() for t in re.findall(r"[^\W_]+", s)]

    query = textfn.query_tokens(text)
    docs = spark.createDataFrame([(i, n) for i, n in enumerate(names)], "id bigint, name string")
    got = {r["id"]: r["matched"] for r in search.text_match(docs, text).collect()}
    want = {i: len(set(py_tokens(n)) & set(query)) for i, n in enumerate(names) if set(py_tokens(n)) & set(query)}
    assert got == want
    q = F.array(*[F.lit(t) for t in query])
    marked = {r["id"]: r["h"] for r in docs.select("id", textfn.highlight(F.col("name"), q).alias("h")).collect()}
    for i, n in enumerate(names):
        assert marked[i].replace("<em>", "").replace("</em>", "") == n
        assert marked[i].count("<em>") == sum(1 for t in py_tokens(n) if t in query)


_DATE_CHARS = st.sampled_from(list("0123456789-/ "))


@settings(max_examples=4, deadline=None, suppress_health_check=list(HealthCheck))
@given(st.lists(st.one_of(st.text(_DATE_CHARS, min_size=8, max_size=11),
                          st.dates().map(lambda d: d.strftime("%Y-%m-%d")),
                          st.sampled_from(["0000-01-01", "2024-02-29", "2023-02-29", "9999-12-31", "0001-01-01"])),
                min_size=1, max_size=80))
def test_date_checks_equal_python(spark, texts):
    import datetime as dt
    import re

    from pyspark.sql import functions as F

    from daypulse.functions import timecols

    def expected(t):
        if not re.fullmatch(r"[0-9]{4}-[0-9]{2}-[0-9]{2}", t):
            return False, None
        try:
            day = dt.datetime.strptime(t, "%Y-%m-%d").date()
        except ValueError:
            return False, None
        prev = day - dt.timedelta(days=1) if day > dt.date.min else None
        return True, None if prev is None else prev.strftime("%Y-%m-%d").zfill(10)

    df = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "i int, t string")
    got = {r["i"]: (r["v"], r["p"]) for r in
           df.select("i", timecols.valid_date(F.col("t")).alias("v"), timecols.previous_day(F.col("t")).alias("p")).collect()}
    for i, t in enumerate(texts):
        want = expected(t)
        if want[0] and want[1] is None:
            assert got[i][0] is True
        else:
            assert got[i] == want, t


_row = st.tuples(st.sampled_from(["2020-04-01", "2020-04-02"]), st.sampled_from(["a", "b", "", "B"]),
                 st.integers(0, 3), st.integers(0, 2), st.one_of(st.none(), st.sampled_from(["u1", "u2"])))
