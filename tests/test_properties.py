"""Property tests: generated time texts, and results that do not depend on
partitioning."""

import hypothesis.strategies as st
from hypothesis import HealthCheck, given, settings

from roadcount.plans import frames, reports

DIGITS = st.text(alphabet="0123456789", min_size=1, max_size=3)


@st.composite
def near_iso(draw):
    """Texts shaped like ISO-8601 times, with random digits and separators."""
    year = draw(st.integers(1900, 2100))
    month = draw(st.integers(0, 13))
    day = draw(st.integers(0, 32))
    text = f"{year:04d}-{month:02d}-{day:02d}"
    if draw(st.booleans()):
        sep = draw(st.sampled_from(["T", "T", "T", " ", "t"]))
        text += f"{sep}{draw(st.integers(0, 25)):02d}:{draw(st.integers(0, 61)):02d}"
        if draw(st.booleans()):
            text += f":{draw(st.integers(0, 61)):02d}"
            if draw(st.booleans()):
                text += "." + draw(st.text(alphabet="0123456789", min_size=1, max_size=8))
        text += draw(st.sampled_from(["", "", "Z", "+07:00", "-03:30", "+7:00", "z", "+07"]))
    return draw(st.sampled_from(["", " "])) + text if draw(st.integers(0, 9)) == 0 else text


@settings(max_examples=6, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(texts=st.lists(st.one_of(near_iso(), st.text(max_size=12), DIGITS), min_size=50, max_size=120, unique=True))
def test_time_parser_agrees_with_python(spark, texts):
    from tests import pyref

    df = spark.createDataFrame([(t,) for t in texts], "text string")
    got = {r["text"]: (r["local_time"], r["utc_time"], r["hour"]) for r in frames.parsed_times(df).collect()}
    for t in texts:
        local, utc, _ = pyref.parse_time(t)
        assert got[t] == (local, utc, local.hour if local else None), t


def test_results_do_not_depend_on_partitioning(spark, odd_dir):
    before = spark.conf.get("spark.sql.shuffle.partitions")
    outputs = []
    try:
        for n in ("3", "11"):
            spark.conf.set("spark.sql.shuffle.partitions", n)
            measured = sorted(tuple(r) for r in frames.measure_frames(spark, odd_dir).collect())
            catalog = sorted(tuple(r) for r in reports.frame_catalog(spark, odd_dir).collect())
            outputs.append((measured, catalog))
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
    assert outputs[0] == outputs[1]
