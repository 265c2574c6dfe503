"""paylens: Spark jobs for a merchant payments network and a consumer wallet.

The library turns raw order, top-up, bank-link and merchant tables into
incentive payouts (growth tiers, bill bonuses, first top-up rewards, printer
rebates) and operating reports (daily value by product segment, rolling active
merchants, chain-store subtotals, wallet KPIs).  Every job is a lazy DataFrame
plan; nothing is collected on the Spark driver.
"""

__version__ = "0.1.0"
