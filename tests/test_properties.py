"""Results ignore row order, partitioning and repeated input rows."""

import os

from pyspark.sql import functions as F

from upkeep.operators import hourly as hr, samples as sm, signals as sg
from upkeep.sources import tables as tb


def summary(spark, tags, analog, digital):
    return hr.equipment_hourly_summary(sg.SignalGrid(tags, analog, digital))


def test_hourly_summary_ignores_order_partitioning_and_repeats(spark, data_root):
    folder = os.path.join(data_root, "odd")
    tags, analog, digital = tb.read_tags(spark, folder), tb.read_analog(spark, folder), tb.read_digital(spark, folder)
    base = summary(spark, tags, analog, digital)
    shuffled = summary(spark, tags.repartition(3),
                       analog.unionByName(analog.sample(0.3, seed=1)).repartition(11, "seq").orderBy(F.rand(2)),
                       digital.unionByName(digital).repartition(5).orderBy(F.rand(3)))
    assert base.exceptAll(shuffled).count() == 0 and shuffled.exceptAll(base).count() == 0


def test_non_process_bounds(spark, small):
    g = sg.SignalGrid(tb.read_tags(spark, small), tb.read_analog(spark, small), tb.read_digital(spark, small))
    m = hr.hourly_measures(g)
    assert m.where((F.col("non_process") < 0) | (F.col("non_process") > 3600)).count() == 0


def test_equipment_independent(spark, small):
    tags, analog, digital = tb.read_tags(spark, small), tb.read_analog(spark, small), tb.read_digital(spark, small)
    full = summary(spark, tags, analog, digital)
    code = full.select("code").orderBy("code").first()["code"]
    one_tags = tags.where(F.col("code") == code)
    alone = summary(spark, one_tags, analog, digital)
    assert alone.exceptAll(full.where(F.col("code") == code)).count() == 0
    assert full.where(F.col("code") == code).exceptAll(alone).count() == 0


def test_cleaning_is_idempotent(spark, small):
    analog = tb.read_analog(spark, small)
    once = sm.clean_samples(analog)
    twice = sm.clean_samples(analog.unionByName(analog))
    assert once.exceptAll(twice).count() == 0 and twice.exceptAll(once).count() == 0
