"""Email validation, and the two normalized forms used to compare emails."""

from pyspark.sql import Column
from pyspark.sql.functions import concat, lit, lower, substring_index, trim, when

from contactloom.functions.text import fold_case, strip

# An ASCII address of at most 254 characters: a dot-separated local part of up to 64 characters,
# then "@" and two or more domain labels, the last of which ends in a letter.
_ATOM_PATTERN = r"[A-Za-z0-9!#$%&'*+/=?^_`{|}~-]++"
_DOMAIN_LABEL_PATTERN = r"(?!-)[A-Za-z0-9-]{1,63}+(?<!-)"
EMAIL_PATTERN = (
    r"\A(?=.{1,254}+\z)(?=[^@]{1,64}+@)"
    rf"{_ATOM_PATTERN}(?:\.{_ATOM_PATTERN})*+@{_DOMAIN_LABEL_PATTERN}(?:\.{_DOMAIN_LABEL_PATTERN})++(?<=[A-Za-z])\z"
)


def canonical_email(email: Column) -> Column:
    """Lowercase the domain and preserve the local part. Return null if the email is invalid."""
    local_part = substring_index(email, "@", 1)
    domain = substring_index(email, "@", -1)
    return when(email.rlike(EMAIL_PATTERN), concat(local_part, lit("@"), lower(domain)))


def normalize_email(email: Column | str) -> Column:
    """Return the form used by requests: whitespace-stripped and canonical, or null if invalid."""
    return canonical_email(strip(email))


def email_key(email: Column | str) -> Column:
    """Return the deduplication key used by loads: trimmed and case-folded, without validation."""
    return fold_case(trim(email))
