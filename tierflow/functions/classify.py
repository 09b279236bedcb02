"""Post format classification used by the fact table."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

TEXT, VIDEO, OTHERS = "text", "video", "Others"


def classify_format(is_self: Column | str = "is_self", is_video: Column | str = "is_video") -> Column:
    """``text`` if the post is a self post, else ``video`` if it is a video,
    else ``Others``. A NULL flag counts as not true; both true gives ``text``."""
    s = F.col(is_self) if isinstance(is_self, str) else is_self
    v = F.col(is_video) if isinstance(is_video, str) else is_video
    return F.when(F.coalesce(s, F.lit(False)), F.lit(TEXT)).when(F.coalesce(v, F.lit(False)), F.lit(VIDEO)).otherwise(F.lit(OTHERS))
