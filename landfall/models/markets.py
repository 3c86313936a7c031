"""Market segmentation, state demand regression and association rules for travel patterns."""

from itertools import combinations, combinations_with_replacement

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    collect_set,
    count,
    count_if,
    covar_pop,
    expr,
    isnotnull,
    lit,
    struct,
    when,
    xxhash64,
)

from landfall.functions.codes import VISA_LABELS
from landfall.functions.stats import has_multiple_values
from landfall.operators.lookups import count_by, add_label_placeholders
from landfall.reports.places import state_visitors_by_purpose
from landfall.session import checkpoint_to_scratch

SHARE_COLUMNS = {code: f"{label.lower()}_share" for code, label in VISA_LABELS.items()}
RULE_COLUMNS = ["immigrant_country", "airline", "arrival_port", "visa_classification"]

# Maximum number of k-means initializations to try, since a run can leave a cluster empty.
MAX_STARTS = 20

# Two predictors are collinear if less than this fraction of their variance is independent.
COLLINEARITY_TOLERANCE = 1e-12


def segment_origin_countries(
    fact: DataFrame, num_segments: int = 5, seed: int = 0
) -> DataFrame:
    """Assign each country of residence a k-means `segment` based on its travel purpose shares.

    Segments are numbered from 0 in ascending order of business travel share.
    """
    shares = [
        (count_if(col("visa_type") == code) / count("*")).alias(name)
        for code, name in SHARE_COLUMNS.items()
    ]
    countries = checkpoint_to_scratch(
        fact.filter(
            isnotnull("immigrant_country") & col("visa_type").isin(*SHARE_COLUMNS)
        )
        .groupBy("immigrant_country")
        .agg(count("*").alias("visitors"), *shares)
    )
    features = array_to_vector(array(*SHARE_COLUMNS.values()))
    # Collapse duplicate points into one weighted point so that the initial centroids are distinct.
    points = count_by(countries, *SHARE_COLUMNS.values(), name="countries").orderBy(
        *SHARE_COLUMNS.values()
    )
    points = checkpoint_to_scratch(points).withColumn("features", features)
    num_segments = min(num_segments, points.count())
    if num_segments < 2:
        return countries.withColumn("segment", lit(0))

    kmeans = KMeans(
        k=num_segments,
        weightCol="countries",
        initMode="random",
        maxIter=1000,
        tol=1e-12,
    )
    for attempt in range(MAX_STARTS):
        model = kmeans.setSeed(seed + attempt).fit(points)
        if (
            model.transform(points).select("prediction").distinct().count()
            == num_segments
        ):
            break
    else:
        raise RuntimeError(
            f"k-means left a segment empty in each of {MAX_STARTS} starts"
        )
    centroids = [tuple(centroid) for centroid in model.clusterCenters()]
    segment_ids = lit([sorted(centroids).index(centroid) for centroid in centroids])
    return model.transform(countries.withColumn("features", features)).select(
        *countries.columns, segment_ids[col("prediction")].alias("segment")
    )


def fit_state_demand_regression(fact: DataFrame, state: DataFrame) -> DataFrame:
    """Fit an OLS regression of log visitors on log GDP and log GDP per capita, per travel purpose.

    The coefficients are computed from the means and covariances of these three variables, aliased
    y, a and b below. They are null if there is no unique solution.
    """
    observations = (
        state_visitors_by_purpose(fact, state)
        .filter("visitor_group <> 'All' AND gdp > 0 AND gdp_per_capita > 0")
        .selectExpr(
            "visitor_group AS visa",
            "ln(visitors) AS y",
            "ln(gdp) AS a",
            "ln(gdp_per_capita) AS b",
        )
    )
    pairs = combinations_with_replacement("aby", 2)
    moments = (
        add_label_placeholders(observations, "visa", VISA_LABELS.values())
        .groupBy("visa")
        .agg(
            count("y").alias("states"),
            *(avg(name).alias(f"mean_{name}") for name in "aby"),
            *(has_multiple_values(name).alias(f"{name}_varies") for name in "aby"),
            *(
                covar_pop(left, right).alias(f"cov_{left}{right}")
                for left, right in pairs
            ),
        )
    )
    determinant = "cov_aa * cov_bb - cov_ab * cov_ab"
    is_full_rank = f"a_varies AND b_varies AND {determinant} > {COLLINEARITY_TOLERANCE} * cov_aa * cov_bb"
    return (
        moments.selectExpr(
            "*", f"IF({is_full_rank}, {determinant}, NULL) AS determinant"
        )
        .selectExpr(
            "*",
            "(cov_ay * cov_bb - cov_by * cov_ab) / determinant AS slope_a",
            "(cov_by * cov_aa - cov_ay * cov_ab) / determinant AS slope_b",
        )
        .selectExpr(
            "visa",
            "states",
            "mean_y - slope_a * mean_a - slope_b * mean_b AS intercept",
            "slope_a AS gdp_elasticity",
            "slope_b AS per_capita_elasticity",
            "IF(y_varies, (slope_a * cov_ay + slope_b * cov_by) / cov_yy, NULL) AS r_squared",
        )
    )


def mine_travel_pattern_rules(
    fact: DataFrame,
    min_visitors: int = 5,
    support_divisor: int = 1000,
    min_confidence: float = 0.5,
) -> DataFrame:
    """Mine association rules from subsets of origin, airline, port and visa class to a destination.

    A rule needs `min_visitors` records and a support of at least 1 / `support_divisor` among
    records with a destination. Columns outside its antecedent are null. A rule's support cannot
    exceed that of any one of its items with that destination (Apriori). Single items are therefore
    counted first, and only the frequent ones, at most `support_divisor` per column, are combined
    into antecedents.
    """
    with_destination = fact.filter("destination_state IS NOT NULL")
    grouping_sets = [[name, "destination_state"] for name in RULE_COLUMNS]
    grouped = with_destination.groupingSets(
        grouping_sets, *RULE_COLUMNS, "destination_state"
    )
    item_counts = checkpoint_to_scratch(grouped.agg(count("*").alias("visitors")))
    # The grouping sets count each record once per rule column, even if its value is null.
    record_count = expr(f"nvl(sum(visitors), 0) DIV {len(RULE_COLUMNS)}")
    destination_counts = item_counts.groupBy("destination_state").agg(
        record_count.alias("bound_there")
    )
    total_records = item_counts.select(record_count).first()[0]
    is_frequent = (col("visitors") >= min_visitors) & (
        col("visitors") * support_divisor >= total_records
    )

    rule_counts = _count_conditions(
        with_destination, item_counts.filter(is_frequent), "destination_state"
    )
    candidates = checkpoint_to_scratch(
        rule_counts.filter(is_frequent).join(destination_counts, "destination_state")
    )
    antecedent_counts = _count_conditions(
        with_destination, candidates.select("condition.*")
    )
    return (
        candidates.join(
            antecedent_counts.withColumnRenamed("visitors", "meeting_condition"),
            "condition",
        )
        .withColumn("confidence", col("visitors") / col("meeting_condition"))
        .filter(col("confidence") >= min_confidence)
        .selectExpr(
            "condition.*",
            "destination_state",
            "visitors",
            "confidence",
            f"confidence / (bound_there / {total_records}) AS lift",
        )
    )


def _count_conditions(
    records: DataFrame, allowed_items: DataFrame, *group_cols: str
) -> DataFrame:
    """Count `visitors` per `group_cols` and antecedent (`condition`) of the group's `allowed_items`.

    Other values are set to null to reduce cardinality, then the counts are rolled up into the 15
    grouping sets. Values are matched by hash, so a collision only adds extra antecedents.
    """
    hashes = {name: xxhash64(name, *group_cols) for name in RULE_COLUMNS}
    allowed_hashes = allowed_items.select(
        *(collect_set(hashes[name]).alias(name) for name in hashes)
    ).first()
    masked_cols = {
        name: when(hashes[name].isin(allowed_hashes[name]), col(name))
        for name in hashes
    }
    grouping_sets = [
        [*subset, *group_cols]
        for size in range(1, len(RULE_COLUMNS) + 1)
        for subset in combinations(RULE_COLUMNS, size)
    ]
    has_no_null_items = " AND ".join(
        f"(grouping({name}) = 1 OR {name} IS NOT NULL)" for name in RULE_COLUMNS
    )
    return (
        count_by(records.withColumns(masked_cols), *RULE_COLUMNS, *group_cols)
        .groupingSets(grouping_sets, *RULE_COLUMNS, *group_cols)
        .agg(
            F.sum("visitors").alias("visitors"), expr(has_no_null_items).alias("valid")
        )
        .filter("valid")
        .select(struct(*RULE_COLUMNS).alias("condition"), *group_cols, "visitors")
    )
