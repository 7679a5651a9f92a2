"""Column-level helpers: conforming store rows and flagging bad ones."""
from quayside.functions.quality import (
    Expectation,
    apply_expectations,
    expectation_counts,
    expectation_metrics,
    is_blank,
    quarantine_required,
    quarantine_rules,
    rule_outcomes,
    violated,
)

__all__ = [
    
    
     "Expectation", "apply_expectations",
    "expectation_counts", "expectation_metrics", "is_blank", "quarantine_required",
    "quarantine_rules", "rule_outcomes", "violated",
]
