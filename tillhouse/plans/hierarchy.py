"""The product hierarchy: products belong to subcategories, which belong to categories."""

from pyspark.sql import DataFrame

from tillhouse.operators.joins import lookup


def join_product_hierarchy(
    products: DataFrame, subcategories: DataFrame, categories: DataFrame | None = None
) -> DataFrame:
    """Add each product's subcategory name and category, null from the first unmatched level up."""
    hierarchy = subcategories.select(
        "subcategory_id", "subcategory_name", "category_id"
    )
    if categories is not None:
        category_names = categories.select("category_id", "category_name")
        hierarchy = hierarchy.join(category_names, "category_id", "left")
    return lookup(products, hierarchy, "subcategory_id", "left")
