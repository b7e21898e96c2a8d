"""Column expressions for normalizing region and category labels."""

from pyspark.sql import Column
from pyspark.sql.functions import java_method, lit, lower, nullif, trim, when


def normalize_label(label: Column) -> Column:
    """Lowercase the label and trim leading and trailing spaces."""
    return lower(trim(label))


def blank_to_null(text: Column) -> Column:
    """Replace empty strings with null."""
    return nullif(text, lit(""))


def fold(label: Column) -> Column:
    """Apply Unicode NFC and :func:`normalize_label` so equivalent labels compare equal."""
    # Spark has no Unicode normalization function; calling its bundled ICU keeps this in the JVM.
    nfc_label = java_method(
        lit("com.ibm.icu.text.Normalizer"), lit("compose"), label, lit(False)
    )
    return when(label.isNotNull(), normalize_label(nfc_label))
