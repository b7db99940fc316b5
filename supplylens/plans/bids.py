"""Supplier bids per negotiation round: totals, lowest bid, winners, participation.

A bid is one supplier's summed line totals in one round of a quotation map,
counted only for maps in the reporting period and real (non-placeholder)
suppliers, and only when positive.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from supplylens.functions.columns import after, is_real_supplier
from supplylens.functions.money import money_diff, money_sum
from supplylens.operators.aggregates import lowest_bid_per_round, supplier_round_totals
from supplylens.operators.filters import eligible_rounds, exclude_placeholder_suppliers, filter_after_cutoff
from supplylens.operators.projections import fill_supplier_code
from supplylens.operators.sorting import sort_bids
from supplylens.rules import BID_KEYS, DEFAULT_RULES, ROUND_KEYS, ReportingRules

# Where-clause shared by the equivalent SQL below: maps of the reporting
# period and real suppliers.
_REAL_BID_LINES = """
  map_date > TIMESTAMP '2023-12-31 00:00:00'
  AND supplier_name IS NOT NULL
  AND supplier_name NOT LIKE 'MC -%'
  AND supplier_name NOT LIKE 'SEEL%'
"""

REAL_BIDS_SQL = f"""
SELECT map_id, round_opened_at, map_number, round_id,
       COALESCE(supplier_code, 'F00000') AS supplier_code, supplier_name, total
FROM (
  SELECT map_id, round_opened_at, map_number, round_id, supplier_code, supplier_name,
         CAST(SUM(line_total) AS DECIMAL(38,9)) AS total
  FROM quote_lines
  WHERE {_REAL_BID_LINES}
  GROUP BY map_id, round_opened_at, map_number, round_id, supplier_code, supplier_name
) t
WHERE total > 0
"""

SUPPLIER_BID_REPORT_SQL = REAL_BIDS_SQL + "ORDER BY map_number NULLS FIRST, round_id NULLS FIRST\n"

LOWEST_BID_PER_ROUND_SQL = f"""
SELECT map_id, map_number, round_id, MIN(total) AS lowest_bid
FROM ({REAL_BIDS_SQL}) b
WHERE map_number IS NOT NULL AND round_opened_at > TIMESTAMP '2024-04-01 00:00:00'
GROUP BY map_id, map_number, round_id
"""

ROUND_WINNER_SQL = f"""
WITH b AS ({REAL_BIDS_SQL}),
m AS (SELECT map_id, map_number, round_id, MIN(total) AS low FROM b GROUP BY ALL)
SELECT b.map_id, b.map_number, b.round_id, b.supplier_code, b.supplier_name, b.total
FROM b JOIN m ON b.map_id = m.map_id AND b.map_number IS NOT DISTINCT FROM m.map_number
 AND b.round_id = m.round_id AND b.total = m.low
"""

SUPPLIER_PARTICIPATION_SQL = f"""
WITH b AS ({REAL_BIDS_SQL}),
m AS (SELECT map_id, map_number, round_id, MIN(total) AS low FROM b GROUP BY ALL),
w AS (
  SELECT b.*, (b.total = m.low) AS won FROM b JOIN m ON b.map_id = m.map_id
   AND b.map_number IS NOT DISTINCT FROM m.map_number AND b.round_id = m.round_id)
SELECT supplier_code, supplier_name,
       COUNT(DISTINCT map_id) AS maps_bid, COUNT(DISTINCT round_id) AS rounds_bid,
       COUNT(DISTINCT CASE WHEN won THEN round_id END) AS rounds_won,
       CAST(SUM(total) AS DECIMAL(38,9)) AS total_bid
FROM w GROUP BY supplier_code, supplier_name
"""

RENEGOTIATION_GAIN_SQL = f"""
WITH t AS (
  SELECT map_id, round_seq, supplier_code, supplier_name, SUM(line_total) AS total
  FROM quote_lines WHERE {_REAL_BID_LINES}
  GROUP BY map_id, round_seq, supplier_code, supplier_name
  HAVING SUM(line_total) > 0),
r AS (SELECT map_id, round_seq, MIN(total) AS low FROM t GROUP BY ALL),
n AS (SELECT map_id, MIN(map_number) AS map_number FROM quote_lines GROUP BY map_id),
g AS (
  SELECT map_id, CAST(COUNT(*) AS INTEGER) AS rounds,
         MIN(CASE WHEN round_seq = 1 THEN low END) AS first_lowest,
         ARG_MAX(low, round_seq) AS last_lowest
  FROM r GROUP BY map_id)
SELECT g.map_id, n.map_number, rounds,
       CAST(first_lowest AS DECIMAL(38,9)) AS first_lowest,
       CAST(last_lowest AS DECIMAL(38,9)) AS last_lowest,
       CAST(first_lowest - last_lowest AS DECIMAL(38,9)) AS gain
FROM g JOIN n ON g.map_id = n.map_id WHERE first_lowest IS NOT NULL AND rounds >= 2
"""


def real_bid_lines(quotes: DataFrame, rules: ReportingRules = DEFAULT_RULES) -> DataFrame:
    """Quote lines that count towards bids: maps of the reporting period, real suppliers."""
    return exclude_placeholder_suppliers(filter_after_cutoff(quotes, "map_date", rules.cutoff), rules=rules)


def real_bids(quotes: DataFrame, rules: ReportingRules = DEFAULT_RULES) -> DataFrame:
    """Positive supplier totals per round of real suppliers, codes filled after grouping."""
    totals = supplier_round_totals(real_bid_lines(quotes, rules))
    return fill_supplier_code(totals.where(F.col("total") > 0), rules.default_supplier_code)


def supplier_bid_report(quotes: DataFrame, rules: ReportingRules = DEFAULT_RULES) -> DataFrame:
    """The bid report: real, positive bids per supplier and round, sorted by map number and round."""
    return sort_bids(real_bids(quotes, rules))


def eligible_bids(quotes: DataFrame, rules: ReportingRules = DEFAULT_RULES) -> DataFrame:
    """Bids of rounds with a map number opened after the round cutoff."""
    return eligible_rounds(real_bids(quotes, rules), rules.round_cutoff)


def lowest_eligible_bids(quotes: DataFrame, rules: ReportingRules = DEFAULT_RULES) -> DataFrame:
    """The lowest real bid of each eligible round."""
    return lowest_bid_per_round(eligible_bids(quotes, rules))


def _lowest_holders(bids: DataFrame) -> DataFrame:
    # A limit on the rank is applied before the shuffle too, so a round of very
    # many bids sends each task's lowest ones only.
    return bids.withColumn("place", F.rank().over(Window.partitionBy(*ROUND_KEYS).orderBy("total"))).where("place = 1")


def round_winner(quotes: DataFrame, rules: ReportingRules = DEFAULT_RULES) -> DataFrame:
    """The supplier or suppliers holding the lowest real bid of each round; ties all win."""
    return (
        _lowest_holders(real_bids(quotes, rules))
        .select(*ROUND_KEYS, "supplier_code", "supplier_name", "total")
    )


def supplier_participation(quotes: DataFrame, rules: ReportingRules = DEFAULT_RULES) -> DataFrame:
    """Per supplier: maps and rounds bid, rounds won and the sum of its bids."""
    bids = real_bids(quotes, rules)
    won = _lowest_holders(bids).select("supplier_code", "supplier_name", F.col("round_id").alias("won"))
    # Stacked, not joined: suppliers may lack a code, and no round is gathered in one task.
    both = bids.select("supplier_code", "supplier_name", "map_id", "round_id", "total").unionByName(
        won, allowMissingColumns=True
    )
    return both.groupBy("supplier_code", "supplier_name").agg(
        F.countDistinct("map_id").alias("maps_bid"),
        F.countDistinct("round_id").alias("rounds_bid"),
        F.countDistinct("won").alias("rounds_won"),
        money_sum("total").alias("total_bid"),
    )


def renegotiation_gain(quotes: DataFrame, rules: ReportingRules = DEFAULT_RULES) -> DataFrame:
    """Per map renegotiated over several rounds, the fall of the lowest real bid
    from the opening round to the last round.

    One scan: every line is grouped by (map, round sequence, supplier), with
    the bid total summed over the lines in scope (maps of the reporting
    period, real suppliers) and the map number taken over all lines, so the
    map's number is known even when only some lines carry it. After that
    first, map-side combined sum, one partitioning by map serves both later
    aggregation levels.
    """
    in_scope = after("map_date", rules.cutoff) & is_real_supplier(
        "supplier_name", rules.placeholder_prefixes, rules.ignore_case
    )
    groups = (
        quotes.groupBy("map_id", "round_seq", "supplier_code", "supplier_name")
        .agg(
            money_sum(F.when(in_scope, F.col("line_total"))).alias("total"),
            F.min("map_number").alias("map_number"),
        )
    )
    kept = F.col("total") > 0
    per_round = groups.groupBy("map_id", "round_seq").agg(
        F.min(F.when(kept, F.col("total"))).alias("low"),
        F.min("map_number").alias("map_number"),
    )
    has_bid = F.col("low").isNotNull()
    per_map = per_round.groupBy("map_id").agg(
        F.count(F.when(has_bid, True)).cast("int").alias("rounds"),
        F.min("map_number").alias("map_number"),
        F.min(F.when(F.col("round_seq") == 1, F.col("low"))).alias("first_lowest"),
        F.max_by("low", F.when(has_bid, F.col("round_seq"))).alias("last_lowest"),
    )
    return per_map.where(F.col("first_lowest").isNotNull() & (F.col("rounds") >= 2)).select(
        "map_id",
        "map_number",
        "rounds",
        "first_lowest",
        "last_lowest",
        money_diff("first_lowest", "last_lowest").alias("gain"),
    )

# The streamed reports count each quote id once: the same SQL over distinct lines.
_DISTINCT_LINES = "(SELECT DISTINCT * FROM quote_lines) quote_lines"
STREAMING_SUPPLIER_BID_TOTALS_SQL = REAL_BIDS_SQL.replace("FROM quote_lines", f"FROM {_DISTINCT_LINES}")
STREAMING_LOWEST_BID_PER_ROUND_SQL = LOWEST_BID_PER_ROUND_SQL.replace("FROM quote_lines", f"FROM {_DISTINCT_LINES}")

ELIGIBLE_ROUNDS_SQL = f"""
SELECT * FROM ({REAL_BIDS_SQL}) b
WHERE map_number IS NOT NULL AND round_opened_at > TIMESTAMP '2024-04-01 00:00:00'
"""

PREVIEW_TOP_SQL = (
    REAL_BIDS_SQL
    + "ORDER BY map_number NULLS FIRST, round_id NULLS FIRST, supplier_name NULLS FIRST, "
    + "supplier_code NULLS FIRST, total NULLS FIRST LIMIT 5\n"
)


ORDER_AWARD_CHECK_SQL = f"""
WITH b AS ({REAL_BIDS_SQL}),
seqs AS (SELECT DISTINCT map_id, round_id, round_seq FROM quote_lines),
last AS (
  SELECT map_id, ARG_MAX(round_id, round_seq * 1000000000000000000 + round_id) AS round_id
  FROM (SELECT DISTINCT b.map_id, b.round_id, s.round_seq FROM b JOIN seqs s
        ON b.map_id = s.map_id AND b.round_id = s.round_id) x
  GROUP BY map_id),
w AS (
  SELECT b.map_id, b.round_id, b.supplier_code, b.supplier_name, b.total FROM b JOIN last ON b.map_id = last.map_id AND b.round_id = last.round_id
  WHERE b.total = (SELECT MIN(total) FROM b b2 WHERE b2.map_id = b.map_id AND b2.round_id = b.round_id)),
s AS (SELECT map_id, MIN(round_id) AS last_round_id, MIN(total) AS lowest_bid, COUNT(*) AS winners FROM w GROUP BY map_id)
SELECT o.order_id, o.order_number, o.map_id, o.map_number, o.supplier_code, s.last_round_id, s.lowest_bid,
       s.winners,
       COALESCE(EXISTS (SELECT 1 FROM w WHERE w.map_id = o.map_id AND (w.supplier_code = o.supplier_code
         OR (w.supplier_code IN ('', 'F00000') AND UPPER(TRIM(w.supplier_name)) = UPPER(TRIM(o.supplier_name))))), FALSE)
         AS awarded_to_lowest
FROM purchase_orders o JOIN s ON o.map_id = s.map_id
"""


def order_award_check(quotes: DataFrame, orders: DataFrame, rules: ReportingRules = DEFAULT_RULES) -> DataFrame:
    """Per purchase order of a map with real bids: did it go to a lowest bidder of the map's last round?

    The last round is the one with the highest round sequence (then round
    id) among rounds holding a real positive bid. ``winners`` counts the
    tied lowest bids; ``awarded_to_lowest`` is true when the order's
    supplier code is one of theirs, or its name is that of a bid entered
    without a code (outer spaces and letter case aside).
    """
    lines = real_bid_lines(quotes, rules)
    bids = fill_supplier_code(
        lines.groupBy(*BID_KEYS)
        .agg(money_sum("line_total").alias("total"), F.min("round_seq").alias("round_seq"))
        .where(F.col("total") > 0),
        rules.default_supplier_code,
    )
    # One row per round, then per map: no task gathers the bids of a map.
    rounds = bids.groupBy("map_id", "round_id").agg(F.min("round_seq").alias("seq"), F.min("total").alias("low"))
    last = rounds.groupBy("map_id").agg(F.max(F.struct("seq", "round_id", "low")).alias("last"))
    winners = bids.join(
        last.select("map_id", F.col("last.round_id").alias("round_id"), F.col("last.low").alias("total")),
        ["map_id", "round_id", "total"],
    )
    summary = winners.groupBy("map_id").agg(
        F.min("round_id").alias("last_round_id"),
        F.min("total").alias("lowest_bid"),
        F.count(F.lit(1)).alias("winners"),
    )
    # What an order and a bid are matched by: the code, or the name of a bid without one.
    plain_name = F.struct(F.lit("name").alias("by"), F.upper(F.trim("supplier_name")).alias("value"))
    code = F.struct(F.lit("code").alias("by"), F.col("supplier_code").alias("value"))
    no_code = F.col("supplier_code").isin("", rules.default_supplier_code)
    holders = winners.select("map_id", F.explode(F.array(code, F.when(no_code, plain_name))).alias("holder"))
    awarded = (
        orders.select("order_id", "map_id", F.explode(F.array(code, plain_name)).alias("holder"))
        .where("holder.value is not null")
        .join(holders.where("holder.value is not null"), ["map_id", "holder"], "left_semi")
        .select("order_id", F.lit(True).alias("hit"))
        .distinct()
    )
    return (
        orders.select("order_id", "order_number", "map_id", "map_number", "supplier_code")
        .join(summary, "map_id")
        .join(awarded, "order_id", "left")
        .select(
            "order_id",
            "order_number",
            "map_id",
            "map_number",
            "supplier_code",
            "last_round_id",
            "lowest_bid",
            "winners",
            F.coalesce(F.col("hit"), F.lit(False)).alias("awarded_to_lowest"),
        )
    )
