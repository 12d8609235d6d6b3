"""Column expressions and small DataFrame helpers shared by all jobs."""

from oenoml.functions.columns import (
    FEATURES, HEADER_NAMES, LABEL, KEY, bad_feature_names, clean_name, all_features_valid,
    feature_valid, header_to_column, norm_color, norm_lab, poisson_copies, unit_hash,
    utc_date, utc_month, before_epoch_2000, hours_between,
)
from oenoml.functions.current import current_samples, latest_scores
