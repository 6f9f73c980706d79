"""Spark jobs that find and report on unscheduled referral orders."""

from carequeue.plans.worklist import referral_worklist
from carequeue.session import build_session
from carequeue.settings import Settings
from carequeue.sources.warehouse import Warehouse

__all__ = ["Settings", "Warehouse", "build_session", "referral_worklist"]
