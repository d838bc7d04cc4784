"""Hash-based train/test splitting that keeps each row's assignment stable across runs."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from acervo.functions.text import md5_digit

TRAIN = "train"
TEST = "test"
UNLABELLED = "unlabelled"


def split_by_name(key_col: str, label_col: str | None = None) -> Column:
    """Assign about 25% of keys to 'test' and the rest to 'train'; 'unlabelled' for null labels."""
    split = F.when(md5_digit(key_col) < 4, TEST).otherwise(TRAIN)
    return (
        F.when(F.isnull(label_col), UNLABELLED).otherwise(split) if label_col else split
    )
