"""supplylens: purchasing analytics on Spark.

Reads material requests, purchase requests, quotation maps (supplier bids per
negotiation round), purchase orders and approvals; scopes and links them;
totals each supplier's bid per round; measures the saving between what was
ordered and the cheapest real bid; and exports the results.

Every operator is a ``DataFrame -> DataFrame`` transformation built from
Spark SQL expressions, so Catalyst prunes columns, pushes filters into the
scan and plans partial aggregation before each shuffle.
"""

__version__ = "0.1.0"
