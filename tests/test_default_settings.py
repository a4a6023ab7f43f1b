"""Jobs give the same rows whether or not the session sets its number of shuffle partitions."""

import os

import pytest

from marquee.plans import collaboration, reports

JOBS = [
    collaboration.collaboration_clusters,
    reports.credits_by_decade,
    reports.dangling_credit_refs,
    reports.dangling_episode_parents,
    reports.episode_master,
    reports.master_with_names,
    reports.person_filmography,
    reports.runtime_outliers,
]


@pytest.mark.parametrize("job", JOBS, ids=lambda job: job.__name__)
def test_partition_count_may_be_left_unset(spark, data_root, job):
    folder, setting = os.path.join(data_root, "sf0.001"), "spark.sql.shuffle.partitions"
    before = spark.conf.get(setting)
    want = sorted(map(repr, job(spark, folder).collect()))
    spark.conf.unset(setting)
    try:
        assert sorted(map(repr, job(spark, folder).collect())) == want
    finally:
        spark.conf.set(setting, before)
