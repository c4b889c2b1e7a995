"""Clocked shifts against orders: who sold while off shift, and which hours lack cashiers.

Shifts are intervals.  Instead of comparing every order with every shift, both
are placed in buckets of the calendar (days, hours or minutes) and meet there.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from steeped.operators.sequence import running_total
from steeped.session import materialize

SECOND = 1_000_000
MINUTE, HOUR, DAY = 60 * SECOND, 3600 * SECOND, 86400 * SECOND
#: Longer shifts were not clocked out in time and do not count.
LONGEST_SHIFT = DAY


def wall_clock(ts: str) -> Column:
    """Microseconds from 1970 to a wall-clock time, in no time zone."""
    seconds = (F.extract(F.lit("SECOND"), ts) * SECOND).cast("bigint")
    minutes = (F.unix_date(F.to_date(ts)).cast("bigint") * 24 + F.hour(ts)) * 60 + F.minute(ts)
    return minutes * MINUTE + seconds


def _bucket(moment, size: int) -> Column:
    return F.floor((F.col(moment) if isinstance(moment, str) else moment) / F.lit(size))


def working_times(shifts: DataFrame) -> DataFrame:
    """``employee_id``, ``start`` and ``end`` of the times each employee was on shift, overlapping shifts merged.

    Shifts without an end, with one before their start and of more than a day
    are left out.
    """
    clocked = shifts.select("employee_id", wall_clock("starts_at").alias("start"), wall_clock("ends_at").alias("end"))
    clocked = clocked.where((F.col("end") > F.col("start")) & (F.col("end") - F.col("start") <= LONGEST_SHIFT))
    order = Window.partitionBy("employee_id").orderBy("start", "end")
    before = order.rowsBetween(Window.unboundedPreceding, -1)
    apart = F.coalesce(F.col("start") > F.max("end").over(before), F.lit(True))
    return (
        clocked.withColumn("apart", apart)
        .withColumn("spell", F.count_if("apart").over(order.rowsBetween(Window.unboundedPreceding, 0)))
        .groupBy("employee_id", "spell")
        .agg(F.min("start").alias("start"), F.max("end").alias("end"))
        .drop("spell")
    )


def _staff_by_minute(moments: DataFrame, times: DataFrame) -> DataFrame:
    """For each minute that holds one of ``moments`` (column ``at``): the staff on shift before it, and changes in it.

    Changes are summed per minute and then accumulated over the minutes, so
    neither orders nor shifts are compared with each other.
    """
    changes = times.select(
        F.inline(
            F.array(F.struct(F.col("start").alias("at"), F.lit(1).alias("n")), F.struct(F.col("end").alias("at"), F.lit(-1).alias("n")))
        )
    )
    changes = changes.groupBy("at").agg(F.sum("n").alias("n")).unionByName(
        moments.select(_bucket("at", MINUTE).alias("minute")).distinct().select((F.col("minute") * MINUTE).alias("at"), F.lit(0).cast("bigint").alias("n"))
    )
    minutes = changes.groupBy(_bucket("at", MINUTE).alias("minute")).agg(
        F.sum("n").alias("net"), F.collect_list(F.struct("at", "n")).alias("changes")
    )
    return running_total(minutes, [], ["minute"], "net", "before", out_type="bigint").drop("net")


def off_shift_orders(orders: DataFrame, shifts: DataFrame) -> DataFrame:
    """Orders whose employee was not on shift at ``order_date``, with the number of employees who were.

    A shift covers the times from its start up to but not including its end.
    Orders without an employee are left out.
    """
    times = working_times(shifts)
    days = F.sequence(_bucket("start", DAY), _bucket(F.col("end") - 1, DAY))
    on_day = times.select("employee_id", "start", "end", F.explode(days).alias("day"))
    sold = orders.where(F.col("employee_id").isNotNull()).withColumn("at", wall_clock("order_date"))
    sold = sold.withColumn("day", _bucket("at", DAY))
    covered = (
        (sold.employee_id == on_day.employee_id)
        & (sold.day == on_day.day)
        & (sold.at >= on_day.start)
        & (sold.at < on_day.end)
    )
    # Few orders are left, and they are needed twice.
    off = materialize(sold.join(on_day, covered, "left_anti"), "off-shift")
    staff = _staff_by_minute(off.select("at"), times)
    since = F.filter("changes", lambda change: change["at"] <= F.col("at"))
    others = F.col("before") + F.aggregate(since, F.lit(0).cast("bigint"), lambda n, change: n + change["n"])
    return (
        off.withColumn("minute", _bucket("at", MINUTE))
        .join(staff, "minute", "left")
        .select("order_id", "order_date", "total_amount", "employee_id", F.coalesce(others, F.lit(0)).cast("bigint").alias("others_on_shift"))
    )


_COUNTING_SHIFTS_SQL = "SELECT * FROM shifts WHERE ends_at > starts_at AND ends_at <= starts_at + INTERVAL 24 HOUR"

OFF_SHIFT_ORDERS_SQL = f"""
WITH s AS ({_COUNTING_SHIFTS_SQL})
SELECT o.order_id, o.order_date, o.total_amount, o.employee_id,
       (SELECT count(DISTINCT s.employee_id) FROM s WHERE s.starts_at <= o.order_date AND o.order_date < s.ends_at)
         AS others_on_shift
FROM shop_orders o
WHERE o.employee_id IS NOT NULL AND NOT EXISTS (
  SELECT 1 FROM s WHERE s.employee_id = o.employee_id AND s.starts_at <= o.order_date AND o.order_date < s.ends_at)
"""


def staffing_gap_by_hour(orders: DataFrame, shifts: DataFrame, employees: DataFrame, role: str = "Cashier") -> DataFrame:
    """Orders and cashier time per hour of the day, and the whole hours that each lacks.

    ``needed_hours`` spreads the cashiers' whole time over the day in proportion
    to orders.  ``missing_hours`` is rounded up from the exact difference, in
    whole microseconds.
    """
    cashiers = employees.where(F.col("role") == role).select("employee_id").distinct()
    times = working_times(shifts.join(cashiers, "employee_id", "left_semi"))
    hours = times.select("start", "end", F.explode(F.sequence(_bucket("start", HOUR), _bucket(F.col("end") - 1, HOUR))).alias("n"))
    inside = F.least("end", (F.col("n") + 1) * HOUR) - F.greatest("start", F.col("n") * HOUR)
    staffed = hours.groupBy(F.pmod("n", F.lit(24)).cast("int").alias("hour")).agg(F.sum(inside).alias("time"))
    sold = orders.where(F.col("order_date").isNotNull()).groupBy(F.hour("order_date").alias("hour")).agg(F.count(F.lit(1)).alias("orders"))
    # 24 rows at most from here on.
    by_hour = sold.join(staffed, "hour", "full").select(
        "hour", *(F.coalesce(c, F.lit(0)).cast("decimal(38,0)").alias(c) for c in ("orders", "time"))
    )
    day = Window.partitionBy()
    lacking = F.col("orders") * F.col("all_time") - F.col("time") * F.col("all_orders")
    unit = F.col("all_orders") * F.lit(HOUR)
    return (
        by_hour.withColumn("all_orders", F.sum("orders").over(day).cast("decimal(19,0)"))
        .withColumn("all_time", F.sum("time").over(day).cast("decimal(19,0)"))
        .withColumns({c: F.col(c).cast("decimal(19,0)") for c in ("orders", "time")})
        .withColumn("lacking", lacking.cast("decimal(38,0)"))
        .withColumn("unit", unit.cast("decimal(38,0)"))
        .select(
            "hour",
            F.col("orders").cast("bigint").alias("orders"),
            (F.col("time").cast("double") / HOUR).alias("cashier_hours"),
            F.when(F.col("all_orders") > 0, F.col("orders").cast("double") * F.col("all_time").cast("double") / F.col("all_orders").cast("double") / HOUR).alias("needed_hours"),
            F.when(F.col("all_orders") > 0, F.when(F.col("lacking") > 0, F.expr("(lacking + unit - 1) div unit")).otherwise(0)).cast("bigint").alias("missing_hours"),
        )
        .orderBy("hour")
    )


STAFFING_GAP_BY_HOUR_SQL = f"""
WITH s AS (SELECT DISTINCT employee_id, starts_at, ends_at FROM ({_COUNTING_SHIFTS_SQL})
           WHERE employee_id IN (SELECT employee_id FROM employees WHERE role = 'Cashier')),
edges AS (SELECT employee_id, starts_at AS t FROM s UNION SELECT employee_id, ends_at FROM s
          UNION SELECT employee_id, unnest(generate_series(date_trunc('hour', starts_at), ends_at, INTERVAL 1 HOUR)) FROM s),
pieces AS (SELECT employee_id, t, lead(t) OVER (PARTITION BY employee_id ORDER BY t) AS u FROM edges),
worked AS (SELECT hour(t) AS hour, sum(epoch_us(u) - epoch_us(t))::HUGEINT AS time FROM pieces p
           WHERE u IS NOT NULL AND EXISTS (SELECT 1 FROM s WHERE s.employee_id = p.employee_id AND s.starts_at <= p.t AND s.ends_at >= p.u)
           GROUP BY 1),
sold AS (SELECT hour(order_date) AS hour, count(*)::HUGEINT AS orders FROM shop_orders WHERE order_date IS NOT NULL GROUP BY 1),
b AS (SELECT hour, coalesce(orders, 0) AS orders, coalesce(time, 0) AS time FROM sold FULL JOIN worked USING (hour)),
t AS (SELECT *, sum(orders) OVER ()::HUGEINT AS all_orders, sum(time) OVER ()::HUGEINT AS all_time FROM b)
SELECT hour::INTEGER AS hour, orders::BIGINT AS orders, time / 3600000000.0::DOUBLE AS cashier_hours,
       CASE WHEN all_orders > 0 THEN orders::DOUBLE * all_time::DOUBLE / all_orders::DOUBLE / 3600000000.0 END AS needed_hours,
       CASE WHEN all_orders > 0 THEN greatest(0,
         (orders * all_time - time * all_orders + all_orders * 3600000000 - 1) // (all_orders * 3600000000))::BIGINT END AS missing_hours
FROM t ORDER BY 1
"""
