"""Menu slots that are ordered together in one box."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def menu_slot_pairs(box_recipes: DataFrame) -> DataFrame:
    """Boxes holding both of two slots, and how much more often than by chance (``lift``).

    A box holds a slot once, so its pairs are bounded by the menu. Each box also
    counts as a pair of every slot with itself and of nothing with nothing, which
    gives the slots' and the week's box counts without another pass.
    """
    boxes = box_recipes.groupBy("week", "entity", "order_line_items_id").agg(
        F.array_sort(F.collect_set("slot")).alias("slots"))
    pairs = F.flatten(F.transform("slots", lambda a: F.transform(
        F.filter("slots", lambda b: b >= a), lambda b: F.struct(a.alias("a"), b.alias("b")))))
    box = F.array(F.struct(F.lit(None).cast("int").alias("a"), F.lit(None).cast("int").alias("b")))
    counts = (
        boxes.select("week", "entity", F.explode(F.concat(pairs, box)).alias("pair"))
        .groupBy("week", "entity", F.col("pair.a").alias("slot_a"), F.col("pair.b").alias("slot_b"))
        .agg(F.count(F.lit(1)).alias("boxes_together"))
    )
    week = Window.partitionBy("week", "entity")
    own = F.when(F.col("slot_a") == F.col("slot_b"), F.col("boxes_together"))
    return (
        counts
        .withColumn("boxes", F.max(F.when(F.col("slot_a").isNull(), F.col("boxes_together"))).over(week))
        .withColumn("boxes_a", F.max(own).over(Window.partitionBy("week", "entity", "slot_a")))
        .withColumn("boxes_b", F.max(own).over(Window.partitionBy("week", "entity", "slot_b")))
        .where("slot_a < slot_b")
        .select("week", "entity", "slot_a", "slot_b", "boxes_together", "boxes_a", "boxes_b", "boxes",
                (F.col("boxes_together").cast("double") * F.col("boxes")
                 / (F.col("boxes_a").cast("double") * F.col("boxes_b"))).alias("lift"))
    )


MENU_SLOT_PAIRS_SQL = """
with s as (select distinct week, entity, order_line_items_id as box, slot from box_recipes),
n as (select week, entity, slot, count(*) as n from s where slot is not null group by all),
t as (select week, entity, count(distinct coalesce(box, -1)) as n from s group by all),
p as (
  select a.week, a.entity, a.slot as slot_a, b.slot as slot_b, count(*) as boxes_together
  from s a join s b on a.week is not distinct from b.week and a.entity is not distinct from b.entity
    and a.box is not distinct from b.box and a.slot < b.slot
  group by all)
select p.week, p.entity, p.slot_a, p.slot_b, p.boxes_together, a.n as boxes_a, b.n as boxes_b,
  t.n as boxes, p.boxes_together::double * t.n / (a.n::double * b.n) as lift
from p
join n a on a.week is not distinct from p.week and a.entity is not distinct from p.entity and a.slot = p.slot_a
join n b on b.week is not distinct from p.week and b.entity is not distinct from p.entity and b.slot = p.slot_b
join t on t.week is not distinct from p.week and t.entity is not distinct from p.entity
"""
