"""Detect and redact email addresses, IP addresses, payment card numbers and phone numbers.

Strict rules match well-formed values, which are always redacted. High-recall generators then produce
overlapping candidate spans for other cases: obfuscated addresses, national phone formats, or a card
number embedded in other digits. Boosted trees score each candidate on its format and context, and a
calibrated threshold per PII kind determines whether it is redacted.
"""
