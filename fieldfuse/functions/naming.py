"""Expressions that build image paths and human-readable class names."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    format_string,
    lit,
    replace,
    substring_index,
    translate,
)

# Class labels have the form {crop}___{disease}.
CROP_SEPARATOR = "___"


def sample_image_path(
    label: Column, region: Column, season: Column, replicate: Column
) -> Column:
    """Build a sample's image path, for example `images/Pear___Scab__North_Vale__Spring__007.jpg`."""
    return format_string(
        "images/%s__%s__%s__%03d.jpg",
        label,
        translate(region, " ", "_"),
        season,
        replicate,
    )


def display_name(label: Column) -> Column:
    """Format a label for display: `Pear___Leaf_scab` becomes `Pear | Leaf scab`."""
    return translate(replace(label, lit(CROP_SEPARATOR), lit(" | ")), "_", " ")


def short_label_name(label: Column) -> Column:
    """Extract the disease name from a label: `Pear___Leaf_scab` becomes `Leaf scab`."""
    return translate(substring_index(label, CROP_SEPARATOR, -1), "_", " ")
