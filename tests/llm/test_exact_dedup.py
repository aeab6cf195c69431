"""Exact copies: the code of fingerprints, the groups, and rows with odd ids."""

import numpy as np
import pyarrow as pa
import pytest

from quarry.llm import exact_dedup
from tests.helpers import assert_matches_sql, duck


@pytest.mark.parametrize("values", [
    [], [0], [7], [0, 0, 9], np.sort(np.random.default_rng(1).integers(0, 1 << 48, 3000))])
def test_golomb_codes_decode(values):
    values = np.array(values, np.int64)
    bits, code = exact_dedup.golomb_encode(values)
    assert exact_dedup.golomb_decode(bits, len(values), code).tolist() == values.tolist()


def test_documents_match_sql(spark, sf001):
    assert_matches_sql(exact_dedup.exact_copies(spark, sf001), duck(sf001), exact_dedup.EXACT_COPIES_SQL)


def test_copies_in_and_across_tasks(spark):
    long = "x" * 100_000
    rows = [(1, None), (2, ""), (None, "x"), (None, "x"), (3, "y"), (3, "y"), (4, "z"), (5, long),
            (6, long), (7, " "), *((i, "hot") for i in range(10, 200))]
    docs = spark.createDataFrame([(*r, 0) for r in rows], "id long, text string, digest int").repartition(5)
    got = exact_dedup.mark_copies(docs, id_col="id").collect()
    groups = {(r["keep_id"], r["group_size"]) for r in got}
    assert groups == {(2, 2), (None, 2), (3, 2), (4, 1), (6, 2), (7, 1), (199, 190)}
    assert len(got) == len(rows)
    assert sorted(r["id"] or 0 for r in got if r["kept"]) == [0, 2, 3, 4, 6, 7, 199]


def test_a_fingerprint_shared_by_chance_only_makes_suspects():
    blocks = {"block": [0], "ids": [[1, 2]], "digests": [b"a" * 8 + b"b" * 24 + b"a" * 8 + b"c" * 24]}
    answers = pa.table({"owner": [0], "n": [1], "bitmap": [b"\x00"]})
    rows = exact_dedup._marked(pa.table(blocks), answers).to_pylist()
    assert [r["suspect"] for r in rows] == [True, True] and rows[0]["digest"] != rows[1]["digest"]


def test_no_rows(spark):
    assert exact_dedup.mark_copies(spark.createDataFrame([], "doc_id string, text string")).collect() == []
