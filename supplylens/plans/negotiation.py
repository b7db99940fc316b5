"""What else could have been awarded, who bids together, and what was really paid."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from supplylens.functions.columns import after, is_real_supplier, month_start
from supplylens.functions.money import money_diff, money_sum
from supplylens.plans.bids import REAL_BIDS_SQL, real_bid_lines, real_bids
from supplylens.rules import DEFAULT_RULES, ReportingRules
from supplylens.session import stored

SPLIT_AWARD_POTENTIAL_SQL = """
WITH i AS (SELECT map_id, round_id, COUNT(DISTINCT map_item_id) AS items FROM quote_lines GROUP BY ALL),
o AS (
  SELECT map_id, round_id, supplier_code, supplier_name, map_item_id, SUM(line_total) AS offer
  FROM (SELECT DISTINCT * FROM quote_lines)
  WHERE map_date > TIMESTAMP '2023-12-31 00:00:00' AND supplier_name IS NOT NULL
    AND supplier_name NOT LIKE 'MC -%' AND supplier_name NOT LIKE 'SEEL%'
  GROUP BY ALL HAVING SUM(line_total) > 0),
s AS (
  SELECT map_id, round_id, COUNT(*) AS items_offered, SUM(low) AS split_total
  FROM (SELECT map_id, round_id, map_item_id, MIN(offer) AS low FROM o GROUP BY ALL) GROUP BY ALL),
c AS (
  SELECT t.map_id, t.round_id, COUNT(*) AS complete, MIN(total) AS single_total
  FROM (SELECT map_id, round_id, supplier_code, supplier_name, COUNT(*) AS n, SUM(offer) AS total FROM o GROUP BY ALL) t
  JOIN i ON t.map_id = i.map_id AND t.round_id = i.round_id AND t.n = i.items GROUP BY ALL)
SELECT s.map_id, s.round_id, i.items, items_offered, COALESCE(complete, 0) AS complete_suppliers,
       single_total, split_total, single_total - split_total AS gain
FROM s JOIN i ON s.map_id = i.map_id AND s.round_id = i.round_id
LEFT JOIN c ON s.map_id = c.map_id AND s.round_id = c.round_id
"""

COBIDDING_PAIRS_SQL = f"""
WITH b AS ({REAL_BIDS_SQL}),
m AS (SELECT map_id, round_id, MIN(total) AS low FROM b GROUP BY ALL),
s AS (
  SELECT b.map_id, b.round_id, supplier_code AS code, BOOL_OR(total = low) AS lowest
  FROM b JOIN m ON b.map_id = m.map_id AND b.round_id = m.round_id
  WHERE supplier_code NOT IN ('', 'F00000') GROUP BY ALL),
n AS (SELECT code, COUNT(*) AS rounds FROM s GROUP BY code)
SELECT x.code AS code_a, y.code AS code_b, COUNT(*) AS rounds_together,
       COUNT(*) FILTER (x.lowest) AS a_lowest, COUNT(*) FILTER (y.lowest) AS b_lowest,
       ANY_VALUE(a.rounds) AS a_rounds, ANY_VALUE(b.rounds) AS b_rounds
FROM s x JOIN s y ON x.map_id = y.map_id AND x.round_id = y.round_id AND x.code < y.code
JOIN n a ON x.code = a.code JOIN n b ON y.code = b.code
GROUP BY x.code, y.code
"""

LAST_PAID_PRICE_SQL = """
WITH i AS (
  SELECT map_item_id, material_id, MIN(map_date) AS map_date, MAX(last_purchase_price) AS stated_price
  FROM quote_lines GROUP BY ALL),
p AS (
  SELECT i.map_item_id, i.material_id, o.order_date, l.order_item_id, l.unit_price
  FROM i JOIN order_items l ON i.material_id = l.material_id AND l.unit_price > 0
  JOIN purchase_orders o ON l.order_id = o.order_id AND o.order_date < i.map_date
  QUALIFY ROW_NUMBER() OVER (PARTITION BY i.map_item_id, i.material_id
                             ORDER BY o.order_date DESC, l.order_item_id DESC) = 1)
SELECT i.map_item_id, i.material_id, i.map_date, i.stated_price, p.unit_price AS paid_price,
       p.order_date AS paid_at, p.order_item_id, i.stated_price - p.unit_price AS difference
FROM i LEFT JOIN p ON i.map_item_id = p.map_item_id AND i.material_id = p.material_id
"""


def split_award_potential(quotes: DataFrame, rules: ReportingRules = DEFAULT_RULES) -> DataFrame:
    """Per round, the cheapest complete bidder against the cheapest real bidder of each item.

    Lines are summed per supplier and item first. A zero offer is an item not
    quoted; ``single_total`` and ``gain`` are null when nobody quoted every item.
    """
    in_scope = after("map_date", rules.cutoff) & is_real_supplier(
        "supplier_name", rules.placeholder_prefixes, rules.ignore_case
    )
    a_round, supplier = ["map_id", "round_id"], ["supplier_code", "supplier_name"]
    lines = quotes.select(
        "quote_id", *a_round, *supplier, "map_item_id", F.when(in_scope, F.col("line_total")).alias("asked")
    ).distinct()
    sums = lines.groupBy(*a_round, *supplier, "map_item_id").agg(money_sum("asked").alias("asked"))
    offers = sums.withColumn("offer", F.when(F.col("asked") > 0, F.col("asked")))
    rounds = (
        offers.groupBy(*a_round, "map_item_id")
        .agg(F.min("offer").alias("low"))
        .groupBy(*a_round)
        .agg(
            F.count(F.lit(1)).alias("items"), F.count("low").alias("items_offered"), money_sum("low").alias("split_total")
        )
        .where("items_offered > 0")
    )
    complete = (
        offers.groupBy(*a_round, *supplier)
        .agg(F.count("offer").alias("items"), money_sum("offer").alias("total"))
        .join(rounds.select(*a_round, "items"), [*a_round, "items"])
        .groupBy(*a_round)
        .agg(F.count(F.lit(1)).alias("complete_suppliers"), F.min("total").alias("single_total"))
    )
    return rounds.join(complete, a_round, "left").select(
        *a_round,
        "items",
        "items_offered",
        F.coalesce("complete_suppliers", F.lit(0)).alias("complete_suppliers"),
        "single_total",
        "split_total",
        money_diff("single_total", "split_total").alias("gain"),
    )


def cobidding_pairs(quotes: DataFrame, rules: ReportingRules = DEFAULT_RULES) -> DataFrame:
    """Per pair of registered suppliers, the rounds both bid in and how often each was lowest.

    Bids are reduced to one row per round and supplier code before pairing, so a
    round gives as many pairs as it has pairs of suppliers, however many lines.
    """
    bids = real_bids(quotes, rules)
    lows = bids.groupBy("map_id", "round_id").agg(F.min("total").alias("low"))
    present = (
        bids.where(~F.col("supplier_code").isin("", rules.default_supplier_code))
        .groupBy("map_id", "round_id", "supplier_code")
        .agg(F.min("total").alias("total"))
        .join(lows, ["map_id", "round_id"])
        .select("map_id", "round_id", F.col("supplier_code").alias("code"), (F.col("total") == F.col("low")).alias("lowest"))
    )
    side = lambda s: present.select(
        "map_id", "round_id", F.col("code").alias(f"code_{s}"), F.col("lowest").alias(f"{s}_won")
    )
    rounds = present.groupBy("code").agg(F.count(F.lit(1)).alias("rounds"))
    of = lambda s: rounds.select(F.col("code").alias(f"code_{s}"), F.col("rounds").alias(f"{s}_rounds"))
    return (
        side("a")
        .join(side("b"), ["map_id", "round_id"])
        .where("code_a < code_b")
        .groupBy("code_a", "code_b")
        .agg(
            F.count(F.lit(1)).alias("rounds_together"),
            F.count_if("a_won").alias("a_lowest"),
            F.count_if("b_won").alias("b_lowest"),
        )
        .join(of("a"), "code_a")
        .join(of("b"), "code_b")
        .select("code_a", "code_b", "rounds_together", "a_lowest", "b_lowest", "a_rounds", "b_rounds")
    )


def last_paid_price(quotes: DataFrame, order_items: DataFrame, orders: DataFrame) -> DataFrame:
    """Per map item, the last price paid for its material before the map opened, beside the price its quotes state.

    Purchases and map dates are reduced to one row per material and instant and
    laid on one timeline, cut by month: a purchase is looked up within the month
    and else carried over from the months before. So a material bought very
    often is spread over its months, and no purchase is paired with every map.
    """
    items = quotes.groupBy("map_item_id", "material_id").agg(
        F.min("map_date").alias("map_date"), F.max("last_purchase_price").alias("stated_price")
    )
    paid = (
        order_items.where("unit_price > 0")
        .join(orders.where("order_date is not null").select("order_id", "order_date"), "order_id")
        .groupBy("material_id", F.col("order_date").alias("at"))
        .agg(F.max("order_item_id").alias("order_item_id"), F.max_by("unit_price", "order_item_id").alias("paid_price"))
        .select("material_id", "at", F.struct(F.col("at").alias("paid_at"), "order_item_id", "paid_price").alias("paid"))
    )
    opened = items.where("map_date is not null").select("material_id", F.col("map_date").alias("at")).distinct()
    timeline = paid.unionByName(opened, allowMissingColumns=True).withColumn("month", month_start("at"))

    # At one instant the map comes first: only earlier purchases count.
    so_far = Window.partitionBy("material_id", "month").orderBy("at", F.col("paid").isNotNull())
    so_far = so_far.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    months_before = Window.partitionBy("material_id").orderBy("month").rowsBetween(Window.unboundedPreceding, -1)
    carried = (
        timeline.groupBy("material_id", "month")
        .agg(F.max("paid").alias("closing"))
        .select("material_id", "month", F.last("closing", ignorenulls=True).over(months_before).alias("carried"))
    )
    found = (
        timeline.select("material_id", "month", "at", "paid", F.last("paid", ignorenulls=True).over(so_far).alias("within"))
        .where("paid is null")
        .join(carried, ["material_id", "month"])
        .select("material_id", F.col("at").alias("map_date"), F.coalesce("within", "carried").alias("paid"))
    )
    return items.join(found, ["material_id", "map_date"], "left").select(
        "map_item_id",
        "material_id",
        "map_date",
        "stated_price",
        "paid.paid_price",
        "paid.paid_at",
        "paid.order_item_id",
        money_diff("stated_price", "paid.paid_price").alias("difference"),
    )


AWARD_TO_FEW_SUPPLIERS_SQL = """
WITH i AS (SELECT DISTINCT map_id, round_id, map_item_id FROM quote_lines),
n AS (SELECT map_id, round_id, COUNT(*) AS items FROM i GROUP BY map_id, round_id),
o AS (
  SELECT map_id, round_id, map_item_id, supplier_name AS s, SUM(line_total) AS offer
  FROM (SELECT DISTINCT quote_id, map_id, round_id, map_item_id, supplier_name, line_total FROM quote_lines
        WHERE map_date > TIMESTAMP '2023-12-31 00:00:00' AND supplier_name IS NOT NULL
          AND supplier_name NOT LIKE 'MC -%' AND supplier_name NOT LIKE 'SEEL%')
  GROUP BY ALL HAVING SUM(line_total) > 0),
b AS (SELECT DISTINCT map_id, round_id, s FROM o),
p AS (SELECT a.map_id, a.round_id, a.s AS s1, b.s AS s2 FROM b a JOIN b ON a.map_id = b.map_id AND a.round_id = b.round_id AND a.s <= b.s),
c AS (
  SELECT p.map_id, p.round_id, s1, s2, i.map_item_id, LEAST(x.offer, y.offer) AS offer
  FROM p JOIN i ON p.map_id = i.map_id AND p.round_id = i.round_id
  LEFT JOIN o x ON x.map_id = p.map_id AND x.round_id = p.round_id AND x.map_item_id = i.map_item_id AND x.s = s1
  LEFT JOIN o y ON y.map_id = p.map_id AND y.round_id = p.round_id AND y.map_item_id = i.map_item_id AND y.s = s2),
t AS (
  SELECT map_id, round_id, s1, s2, SUM(offer) AS cost FROM c GROUP BY map_id, round_id, s1, s2 HAVING COUNT(*) = COUNT(offer))
SELECT t.map_id, t.round_id, n.items, CAST(cost AS DECIMAL(38,9)) AS best_total,
       CASE WHEN s1 = s2 THEN [s1] ELSE [s1, s2] END AS suppliers
FROM t JOIN n ON t.map_id = n.map_id AND t.round_id = n.round_id
QUALIFY ROW_NUMBER() OVER (PARTITION BY t.map_id, t.round_id ORDER BY cost, s1 <> s2, s1, s2) = 1
"""


def award_to_few_suppliers(quotes: DataFrame, most: int = 2, rules: ReportingRules = DEFAULT_RULES) -> DataFrame:
    """Per round, the cheapest way to buy every item from at most ``most`` suppliers.

    Each item goes to the lowest offer among the chosen suppliers. Of equal
    costs the fewest suppliers win, then the names that sort first. Rounds in
    which no such choice covers every item are absent.

    Every choice must include a bidder of the round's scarcest item, so choices
    grow from those bidders only: from the first of them by name, by further
    suppliers in order of name, so that each choice comes up once. It is kept only
    while its suppliers' offers, with as many more as the best-covering ones could
    add, can reach the number of items. A single supplier costs the sum of its
    offers; only larger choices are compared item by item.
    """
    if most < 1:
        raise ValueError("most must be at least 1")
    round_key = ["map_id", "round_id"]
    items = quotes.select(*round_key, "map_item_id").distinct()
    offers = (
        real_bid_lines(quotes, rules)
        .select("quote_id", *round_key, "map_item_id", "supplier_name", "line_total")
        .distinct()
        .groupBy(*round_key, "map_item_id", "supplier_name")
        .agg(money_sum("line_total").alias("offer"))
        .where(F.col("offer") > 0)
    )
    offers = stored(offers, "offers")
    bidders = items.join(
        offers.groupBy(*round_key, "map_item_id").agg(F.count("*").alias("bidders")), [*round_key, "map_item_id"], "left"
    )
    rounds = (
        bidders.groupBy(*round_key)
        .agg(
            F.count("*").alias("items"), F.count("bidders").alias("offered"),
            F.min(F.struct("bidders", "map_item_id"))["map_item_id"].alias("scarcest"),
        )
        .where(F.col("items") == F.col("offered"))
        .drop("offered")
    )
    covers = stored(
        offers.groupBy(*round_key, "supplier_name").agg(F.count("*").alias("covers"), money_sum("offer").alias("cost")),
        "suppliers",
    )
    widest = covers.groupBy(*round_key).agg(F.max("covers").alias("widest"))
    rounds = stored(rounds.join(widest, round_key), "rounds")

    opening = (
        offers.join(rounds, round_key)
        .where(F.col("map_item_id") == F.col("scarcest"))
        .select(*round_key, "supplier_name", F.lit(True).alias("opens"))
    )
    suppliers = stored(
        covers.join(rounds.drop("scarcest"), round_key)
        .join(opening, [*round_key, "supplier_name"], "left")
        .withColumn("opens", F.coalesce("opens", F.lit(False))),
        "bidders",
    )
    single = suppliers.where(F.col("covers") == F.col("items")).select(
        *round_key, "items", F.array("supplier_name").alias("suppliers"), "cost"
    )
    chosen = suppliers.where("opens").select(
        *round_key, "items", "widest", F.array("supplier_name").alias("suppliers"), F.col("covers").alias("reach"),
        F.col("supplier_name").alias("first"), F.lit(None).cast("string").alias("last"),
    )
    added = suppliers.select(*round_key, "supplier_name", "covers", "opens")
    choices = []
    for size in range(2, most + 1):
        chosen = (
            chosen.where(F.col("reach") + (most - size + 1) * F.col("widest") >= F.col("items"))
            .join(added, round_key)
            .where(~F.col("opens") | (F.col("supplier_name") > F.col("first")))
            .where(F.col("last").isNull() | (F.col("supplier_name") > F.col("last")))
            .select(
                *round_key, "items", "widest", F.array_sort(F.array_append("suppliers", F.col("supplier_name"))).alias("suppliers"),
                (F.col("reach") + F.col("covers")).alias("reach"), "first", F.col("supplier_name").alias("last"),
            )
        )
        choices.append(chosen.where(F.col("reach") >= F.col("items")).select(*round_key, "items", "suppliers"))
    awards = single
    if choices:
        several = (
            reduce(DataFrame.unionByName, choices)
            .withColumn("supplier_name", F.explode("suppliers"))
            .join(offers, [*round_key, "supplier_name"])
            # One shuffle for both steps: all offers of a choice, not of a round, meet in one task.
            .repartition(*round_key, "suppliers")
            .groupBy(*round_key, "items", "suppliers", "map_item_id")
            .agg(F.min("offer").alias("offer"))
            .groupBy(*round_key, "items", "suppliers")
            .agg(F.count("*").alias("covered"), money_sum("offer").alias("cost"))
            .where(F.col("covered") == F.col("items"))
        )
        awards = awards.unionByName(several.drop("covered"))
    best = F.min(F.struct("cost", F.size("suppliers").alias("n"), "suppliers")).alias("best")
    return awards.groupBy(*round_key, "items").agg(best).select(
        *round_key, "items", F.col("best.cost").alias("best_total"), F.col("best.suppliers").alias("suppliers")
    )
