"""Detection and redaction of personally identifiable information (PII).

Strict rules detect unambiguous spans. Loose generators produce many more candidates, which may overlap.
Gradient-boosted trees score the candidates on format and context, and calibrated thresholds filter them. The trees
are compiled to SQL, so detection runs in the JVM as a single scan of the corpus with no shuffle.
"""

from tripleweave.llm.pii.detector import find_personal_data
from tripleweave.llm.pii.examples import synthetic_examples
from tripleweave.llm.pii.model import SpanModel, fit_span_model

__all__ = ["SpanModel", "find_personal_data", "fit_span_model", "synthetic_examples"]
