"""Normalised keys for matching place names."""

import pandas as pd
from pyspark.sql.functions import pandas_udf
from pyspark.sql.types import StringType


@pandas_udf(StringType())
def name_key(names: pd.Series) -> pd.Series:
    """Trim surrounding spaces, lowercase and apply Unicode NFC normalisation.

    Spark has no built-in Unicode normalisation, so apply this UDF to distinct names rather than to every reading.
    """
    return names.str.strip(" ").str.lower().str.normalize("NFC")
