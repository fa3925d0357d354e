"""The review jobs against their SQL statements, run in DuckDB over the same tables."""

import math
import os

import duckdb
import pytest

from sentiframe.plans import files, reviews
from sentiframe.plans.files import READ_REVIEW_TSV_SQL, WRITE_REVIEW_TEXT_SQL
from sentiframe.plans.reviews import CLASS_PRIORS_SQL, REPEATED_REVIEW_IDS_SQL, VALIDATE_REVIEW_ROWS_SQL
from sentiframe.sources.review_files import write_review_file
from sentiframe.sources.storage import new_folder
from sentiframe.sources.tables import read_table

TABLES = ("review_train", "review_test", "review_unlabeled")


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def data_dir(request, data_root):
    path = f"{data_root}/{request.param}"
    if not os.path.isdir(path):
        pytest.skip(f"no {path}")
    return path


def _duck(data_dir, sql):
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{data_dir}/{t}.parquet')")
    return con.execute(sql).fetchall()


def _norm(rows):
    return sorted((tuple(tuple(v) if isinstance(v, list) else v for v in r) for r in rows), key=repr)


def test_repeated_review_ids(spark, data_dir):
    assert _norm(reviews.repeated_review_ids(spark, data_dir).collect()) == _norm(_duck(data_dir, REPEATED_REVIEW_IDS_SQL))


def test_validate_review_rows(spark, data_dir):
    assert _norm(reviews.validate_review_rows(spark, data_dir).collect()) == _norm(_duck(data_dir, VALIDATE_REVIEW_ROWS_SQL))


def test_class_priors(spark, data_dir):
    got = {r.label: (r.n_docs, r.log_prior) for r in reviews.class_priors(spark, data_dir).collect()}
    want = {r[0]: (r[1], r[2]) for r in _duck(data_dir, CLASS_PRIORS_SQL)}
    assert got.keys() == want.keys()
    for k in got:
        assert got[k][0] == want[k][0] and math.isclose(got[k][1], want[k][1], rel_tol=1e-12)


def test_write_review_text(spark, data_dir):
    assert _norm(files.write_review_text(spark, data_dir).collect()) == _norm(_duck(data_dir, WRITE_REVIEW_TEXT_SQL))


def test_read_review_tsv(spark, data_dir):
    folder = new_folder(spark, "test-sql")
    write_review_file(read_table(spark, data_dir, "review_train"), f"{folder}/train")
    got = files.read_review_tsv(spark, f"{folder}/train").collect()
    assert _norm(got) == _norm(_duck(data_dir, READ_REVIEW_TSV_SQL))
