"""Session sizing for large inputs."""

from cardflow.session import scale_settings


def test_shuffle_partitions_follow_input_and_cores():
    small = scale_settings(input_bytes=45 * 2**20, total_cores=8)
    assert int(small["spark.sql.shuffle.partitions"]) == 24
    big = scale_settings(input_bytes=100 * 2**40, total_cores=8000)
    assert int(big["spark.sql.shuffle.partitions"]) == 50_000
    mid = scale_settings(input_bytes=2 * 2**40, total_cores=1000)
    assert int(mid["spark.sql.shuffle.partitions"]) == 8192


def test_scale_settings_keep_the_plan_safe():
    s = scale_settings(input_bytes=2**40, total_cores=100)
    assert s["spark.sql.adaptive.enabled"] == "true" and s["spark.sql.adaptive.skewJoin.enabled"] == "true"
    assert s["spark.sql.session.timeZone"] == "UTC"
    assert int(s["spark.sql.files.maxPartitionBytes"]) == 128 * 2**20
