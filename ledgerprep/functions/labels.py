"""Label columns: filling the raw flag and type, and the canonical fraud label."""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# The seven canonical labels in the order the system prompt lists them.
LABEL_ORDER = (
    "CLEAN",
    "CARD_TESTING",
    "ACCOUNT_TAKEOVER",
    "GEO_ANOMALY",
    "MONEY_LAUNDERING_RING",
    "PHISHING",
    "IDENTITY_THEFT",
)

# Characters Python's str.strip() removes: Unicode white space plus the four
# information separators U+001C..U+001F, which Java's \s does not cover.
_EDGE_SPACE = r"[\s\x{1C}-\x{1F}]"
_STRIP_PATTERN = rf"(?U)^{_EDGE_SPACE}+|{_EDGE_SPACE}+$"


@dataclass(frozen=True)
class LabelVocabulary:
    """Raw spellings mapped to canonical labels, with one description per label."""

    mapping: dict[str, str]
    descriptions: dict[str, str]
    labels: tuple[str, ...] = field(default=())

    @classmethod
    def from_catalog(cls, catalog: DataFrame) -> "LabelVocabulary":
        """Collect a ``raw_key, label, description`` catalogue (a few rows) to the driver."""
        rows = catalog.select("raw_key", "label", "description").collect()
        mapping = {r.raw_key: r.label for r in rows}
        descriptions: dict[str, str] = {}
        for r in rows:
            descriptions.setdefault(r.label, r.description)
        known = [label for label in LABEL_ORDER if label in descriptions]
        extra = sorted(label for label in descriptions if label not in LABEL_ORDER)
        return cls(mapping=mapping, descriptions=descriptions, labels=tuple(known + extra))

    def map_column(self) -> Column:
        """The raw-key lookup as a literal map, folded into the plan as a constant."""
        pairs = []
        for key in sorted(self.mapping):
            pairs += [F.lit(key), F.lit(self.mapping[key])]
        return F.create_map(*pairs)


def strip_unicode(col: Column) -> Column:
    """Remove leading and trailing white space as Python's ``str.strip()`` does."""
    return F.regexp_replace(col, _STRIP_PATTERN, "")


def flag_is_zero(flag: Column) -> Column:
    """True where a raw flag reads as 0: null, NaN or any value that truncates to 0."""
    as_double = F.nanvl(flag.cast("double"), F.lit(0.0))
    return F.coalesce(F.abs(as_double) < F.lit(1.0), F.lit(True))


def fill_flag(flag: Column) -> Column:
    """A missing flag becomes 0; other values pass through unchanged."""
    return F.coalesce(flag, F.lit(0))


def fill_type(fraud_type: Column) -> Column:
    """A missing fraud type becomes the empty string."""
    return F.coalesce(fraud_type, F.lit(""))


def label_key(fraud_type: Column) -> Column:
    """Normalised raw spelling: stripped, lower-cased, each space turned into ``_``."""
    return F.translate(F.lower(strip_unicode(fill_type(fraud_type))), " ", "_")


def canonical_label(flag: Column, fraud_type: Column, vocabulary: LabelVocabulary) -> Column:
    """The canonical label: CLEAN for flag 0, else the vocabulary's label or the key upper-cased."""
    key = label_key(fraud_type)
    looked_up = F.try_element_at(vocabulary.map_column(), key)
    return F.when(flag_is_zero(flag), F.lit("CLEAN")).otherwise(F.coalesce(looked_up, F.upper(key)))


def clean_labels(df: DataFrame, flag_col: str = "is_fraud", type_col: str = "fraud_type") -> DataFrame:
    """Fill missing flags with 0 and missing types with ``""``, the first step of labelling."""
    flag_type = df.schema[flag_col].dataType
    return df.withColumns({
        flag_col: fill_flag(F.col(flag_col)).cast(flag_type),
        type_col: fill_type(F.col(type_col)),
    })


def with_label(df: DataFrame, vocabulary: LabelVocabulary, flag_col: str = "is_fraud",
               type_col: str = "fraud_type", out: str = "label") -> DataFrame:
    """Add the canonical label as column ``out``."""
    return df.withColumn(out, canonical_label(F.col(flag_col), F.col(type_col), vocabulary))
