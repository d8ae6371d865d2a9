"""Finding and masking personal data by weak supervision, in DataFrame functions only.

Patterns propose `candidates` of several `kinds`. Regex, gazetteer and context `labelers` vote on
each. Expectation-maximisation estimates how reliable each labeler is, without any hand labels, and
the weighted votes train a span classifier (`model`). `spans` applies it and masks what it finds.
"""

from tallyard.llm.pii.spans import find_personal_data, redact_personal_data

__all__ = ["find_personal_data", "redact_personal_data"]
