"""Place names compared without regard to spelling variants.

Spark has no function for Unicode composition, so this one runs in Python, on Arrow batches. Apply it
to distinct names, not to rows.
"""

from __future__ import annotations

import unicodedata

import pandas as pd
from pyspark.sql import Column, functions as F, types as T

_FORMS = T.StructType([T.StructField("tidy", T.StringType()), T.StructField("place", T.StringType())])


def _tidy(name: str) -> str:
    return " ".join(unicodedata.normalize("NFC", name).split())


def _forms(names: pd.Series) -> pd.DataFrame:
    tidy = names.map(_tidy, na_action="ignore")
    place = tidy.map(lambda t: unicodedata.normalize("NFC", t.casefold()), na_action="ignore")
    return pd.DataFrame({"tidy": tidy, "place": place})


def name_forms(name: Column) -> Column:
    """``tidy``: the name in composed Unicode with single inner spaces and none around it; ``place``:
    the same without regard to case, equal for all spellings of one place."""
    return F.pandas_udf(_forms, _FORMS)(name)
