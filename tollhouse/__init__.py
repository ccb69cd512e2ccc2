"""Tollhouse: a Spark trip lakehouse for measuring a road toll's effect on demand, driver pay and wait times."""

from tollhouse.lakehouse import Lakehouse
from tollhouse.study import STUDY, Study

__all__ = ["STUDY", "Lakehouse", "Study"]
