"""JPEG and PNG decoding with a Java UDF.

Spark's image source only reads individual files, and accepts truncated JPEGs. `DecodePhoto.java` calls the same
JDK readers on a binary column instead, so it works on tables, folders and streams alike.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import array, inline

from fieldfuse.sources.jvm import register_java_udf, create_java_object

FUNCTION_NAME = "fieldfuse_decode_photo"
IMAGE_TYPE = "struct<height: int, width: int, pixels: binary>"


def decode_photos(photos_df: DataFrame, id_column: str = "path") -> DataFrame:
    """Replace `content` with `height`, `width` and 8-bit RGB `pixels`, all null if decoding fails.

    The format is detected from the content, not the file name. Greyscale is copied to all channels, CMYK is converted
    and alpha is dropped. Corrupt files yield nulls and use bounded memory, regardless of their declared dimensions.
    The job fails only if a complete photo is too large for a row or the executor; the error includes its `id_column`.
    """
    spark = photos_df.sparkSession
    decode_udf = register_java_udf(
        spark,
        FUNCTION_NAME,
        lambda: create_java_object(spark, "DecodePhoto"),
        IMAGE_TYPE,
    )
    # The generator blocks predicate pushdown, so downstream filters don't decode each photo a second time.
    return photos_df.select("*", inline(array(decode_udf("content", id_column)))).drop(
        "content"
    )
