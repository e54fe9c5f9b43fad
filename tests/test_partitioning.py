"""Results do not depend on how the input is partitioned."""

import pytest

from pomona.operators import images as im
from pomona.plans import digits, image_reports, listing, transfers
from pomona.tables import image_rows, load_table


def _both(df, n):
    return df.repartition(1), df.repartition(n)


@pytest.mark.parametrize("n", [3, 7])
def test_image_reports_are_partition_free(spark, sf001, n):
    scan = image_rows(spark, sf001)
    for a_in, b_in in [_both(scan, n)]:
        for fn in (image_reports.class_balance, image_reports.image_shape_profile,
                   image_reports.channel_means_by_class, image_reports.pixel_checksums,
                   lambda d: image_reports.exact_duplicates(d).select("origin", "group_key"),
                   lambda d: image_reports.near_duplicates(d, 4)):
            a = sorted(tuple(r) for r in fn(a_in).collect())
            b = sorted(tuple(r) for r in fn(b_in).collect())
            assert a == b


@pytest.mark.parametrize("n", [5])
def test_table_reports_are_partition_free(spark, sf001, n):
    lst = load_table(spark, sf001, "object_listing")
    log = load_table(spark, sf001, "transfer_log")
    la, lb = _both(lst, n)
    ta, tb = _both(log, n)
    pairs = [(listing.clean_listing(la), listing.clean_listing(lb)),
             (transfers.transfer_status_latest(ta), transfers.transfer_status_latest(tb)),
             (transfers.copy_resume_plan(la, ta), transfers.copy_resume_plan(lb, tb))]
    for a, b in pairs:
        assert sorted(tuple(r) for r in a.collect()) == sorted(tuple(r) for r in b.collect())


def test_validation_split_is_partition_free(spark, sf001):
    d = load_table(spark, sf001, "digit_samples").select("sample_id", "split")
    a = digits.validation_split(d.repartition(1)).collect()
    b = digits.validation_split(d.repartition(6)).collect()
    assert sorted(a) == sorted(b)


def test_distinct_images_keeps_every_origin_once(spark, sf001):
    scan = image_rows(spark, sf001)
    out = im.distinct_images(scan.repartition(4))
    assert out.count() == scan.select("origin").distinct().count()


def test_validation_share_is_close_to_the_fraction(spark):
    ids = spark.range(10_000_000_000, 10_000_020_000).selectExpr("id AS sample_id",
                                                                  "'train' AS split")
    for fraction, seed in ((0.1, 42), (0.1, 7), (0.25, 42)):
        share = (digits.validation_split(ids, fraction, seed)
                 .selectExpr("avg(CAST(is_validation AS DOUBLE))").first()[0])
        assert abs(share - fraction) <= 0.01
