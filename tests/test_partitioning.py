"""Results do not depend on how the input is split or shuffled.

Each job runs once with the defaults and once with tiny file splits (which
split scans as far as the files' row groups allow) and an odd number of
shuffle partitions without coalescing; both runs must give the same rows.
"""

from __future__ import annotations

import pytest

from table_checks import rows_of
from lexisense.plans import comments as pc
from lexisense.plans import jobs as pj
from lexisense.plans import reviews as pr
from lexisense.plans import scoring as ps

JOBS = [ps.predict_sentiment, ps.score_each_message, ps.top_words_per_job, pr.load_reviews,
        pr.review_product_sentiment, pc.paginate_threads, pc.order_comments_top,
        pc.collect_until_quota, pc.comment_tree_roots, pc.reply_subtree_sizes,
        pj.status_transitions, pj.results_history]


@pytest.fixture
def many_partitions(spark):
    saved = {k: spark.conf.get(k) for k in ("spark.sql.files.maxPartitionBytes",
                                            "spark.sql.shuffle.partitions",
                                            "spark.sql.adaptive.coalescePartitions.enabled")}
    spark.conf.set("spark.sql.files.maxPartitionBytes", "16k")
    spark.conf.set("spark.sql.shuffle.partitions", "7")
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    yield
    for key, value in saved.items():
        spark.conf.set(key, value)


@pytest.fixture(scope="module")
def baseline(spark, sf001):
    return {job.__name__: rows_of(job(spark, sf001)) for job in JOBS}


@pytest.mark.parametrize("job", JOBS, ids=[j.__name__ for j in JOBS])
def test_same_rows_with_many_partitions(spark, sf001, baseline, many_partitions, job):
    assert rows_of(job(spark, sf001)) == baseline[job.__name__]
