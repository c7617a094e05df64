"""Properties of the search and recommendation results on the small tables."""

import os

from pyspark.sql import Window
from pyspark.sql import functions as F

from lectern.plans import watch_next
from tests.conftest import data_root


def _small():
    return os.path.join(data_root(), "sf0.001")


def test_scores_never_rise_with_rank(spark):
    ranked = watch_next.recommend(spark, _small())
    w = Window.partitionBy("video_id").orderBy("rank")
    checked = ranked.withColumn("prev", F.lag("next_video_count").over(w)).withColumn(
        "prev_rank", F.lag("rank").over(w)
    )
    assert checked.where(F.col("prev") < F.col("next_video_count")).count() == 0
    assert checked.where(F.col("prev_rank").isNotNull() & (F.col("prev_rank") + 1 != F.col("rank"))).count() == 0
    assert ranked.where(F.col("rank") == 1).count() == ranked.select("video_id").distinct().count()
