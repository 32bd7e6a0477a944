"""Tests for the shuffle cost of catalogue joins that Spark would not broadcast automatically."""

from shelfcast.operators import keys


def test_fits_broadcast_is_false_when_auto_broadcast_is_disabled(spark, configure):
    assert keys.fits_broadcast(spark.range(0)) and keys.fits_broadcast(spark.range(3))
    configure("spark.sql.autoBroadcastJoinThreshold", "-1")
    assert not keys.fits_broadcast(spark.range(3))
