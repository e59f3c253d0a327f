"""tillbook: point-of-sale closing analytics on Spark.

From raw register tables (closing records, tickets, ticket lines, discounts,
payments and dispatch guides) it finds every register Z closing, assigns
tickets to closings with an interval join, and builds the closing facts:
sales detail, average prices, sales headers with their VAT split, tenders,
deposits and dispatch guides.  The facts can be appended to a warehouse as an
idempotent incremental load, or produced as a preview report.

All closings are computed together as DataFrame plans; nothing loops over
closings on the driver.
"""

from tillbook.config import LoadConfig, MODULES

__all__ = ["LoadConfig", "MODULES"]
