import os
import random
import uuid

import numpy as np
import pytest
from pyspark.sql import DataFrame

SCHEMA = "doc_id bigint, text string, lang string, source string, n_chars bigint"
#: Columns of a user's own whose names the operators use inside.
CLASHING = "overlap string, mark string, spans string, score string, n_tokens string, class_id string, start string, is_target string"


def invented_text(seed: int, words: int, vocabulary: int = 400) -> str:
    """Random words with some signs, capitals and accents, made up for the tests."""
    r = random.Random(seed)
    word = lambda: "".join(random.Random(r.randrange(vocabulary)).choices("abcdeéioust", k=random.Random(r.randrange(9)).randint(1, 8)))
    return " ".join(r.choice([w, w, w, w.capitalize(), w + ",", w + ".\n"]) for w in (word() for _ in range(words)))


def odd_rows() -> list[tuple[int | None, str | None]]:
    """Nulls, empty and blank texts, a very long text, one without spaces, repeated rows
    and rows without an id, among ordinary ones."""
    passage = invented_text(1, 60)
    rows = [(i, invented_text(i, 40 + i)) for i in range(10, 22)]
    rows += [(30, None), (31, ""), (32, " \n\t "), (33, invented_text(2, 30_000)), (34, "x" * 70_000), (35, "a"), (36, "a")]
    rows += [(40, f"{passage} {invented_text(3, 30)}"), (41, f"{invented_text(4, 25)} {passage}"), (42, passage), (42, passage)]
    return [*rows, (None, passage), (None, None), (50, "tab\tand space 　 \U0001f600 é İ ß Σ'S")]


@pytest.fixture(scope="session")
def documents(spark):
    """A function making a documents table of (doc_id, text), with clashing columns."""

    def make(rows):
        made = spark.createDataFrame([(i, t, "en", "s", len(t or "")) for i, t in rows], SCHEMA)
        return made.selectExpr("*", *(f"'mine' AS {c.split()[0]}" for c in CLASHING.split(", ")))

    return make


@pytest.fixture(scope="session")
def tokenizer_dir() -> str:
    return os.environ["TOKENIZER_DIR"]


def common_and_rare_words(size: int) -> list[str]:
    """Texts of 500 words each, made up for the tests: some words are frequent, most are rare."""
    r = np.random.default_rng(3)
    words = np.array([f"{n:x}" for n in r.integers(1 << 12, 1 << 32, 50_000)])
    return [" ".join(words[(50_000 ** r.random(500)).astype(int)]) for _ in range(size)]


def shuffled_bytes(rows: DataFrame) -> int:
    """What Spark writes to disk between the stages that compute ``rows``."""
    context, group = rows.sparkSession.sparkContext, f"shuffled {uuid.uuid4()}"
    context.setJobGroup(group, "")
    try:
        rows.write.format("noop").mode("overwrite").save()
    finally:
        context.setLocalProperty("spark.jobGroup.id", None)
    context._jsc.sc().listenerBus().waitUntilEmpty()
    jobs, stored = context.statusTracker(), context._jsc.sc().statusStore()
    stages = {s for job in jobs.getJobIdsForGroup(group) for s in jobs.getJobInfo(job).stageIds}
    return sum(stored.lastStageAttempt(s).shuffleWriteBytes() for s in stages)
