"""Recency, frequency and monetary (RFM) analysis of transaction tables on Spark.

The library turns a transaction DataFrame and a column mapping into one
purchase profile per customer, scores the profiles against exact quintile
cut points, labels them with a value tier and a behaviour label, and
summarises each segment.  Every step is a lazy DataFrame transformation
built from Spark built-ins, so Catalyst plans the whole job at once.
"""

from rfmforge.operators.schema import ROLES, normalize, validate_mapping
from rfmforge.operators.period import Period, explicit, trailing
from rfmforge.operators.profile import customer_profile
from rfmforge.operators.cutpoints import quintile_cutpoints, approx_quintile_cutpoints
from rfmforge.operators.scoring import score, label
from rfmforge.operators.summary import segment_summary, score_cells
from rfmforge.plans.rfm import RfmResult, rfm, run_rfm_job

__all__ = [
    "ROLES",
    "normalize",
    "validate_mapping",
    "Period",
    "explicit",
    "trailing",
    "customer_profile",
    "quintile_cutpoints",
    "approx_quintile_cutpoints",
    "score",
    "label",
    "segment_summary",
    "score_cells",
    "RfmResult",
    "rfm",
    "run_rfm_job",
]
