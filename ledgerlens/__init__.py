"""ledgerlens: merchant credit scoring on Spark.

Turns raw JSON snapshots of store orders, web analytics, advertising, social
accounts, product catalogs and debtor-registry records into typed gold tables,
joins them into a monthly panel and scores every merchant from 1 to 1000 in a
single distributed job.  Every operator takes and returns DataFrames; only the
``sources`` and ``plans.store`` modules touch storage.
"""

from ledgerlens.config import ScoringConfig
from ledgerlens.session import build_session, prepare_session

__all__ = ["ScoringConfig", "build_session", "prepare_session"]
