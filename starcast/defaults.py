"""Default modelling settings shared by all jobs. Functions accept overrides as parameters."""

# Minimum and maximum rating, and the increment between valid ratings.
RATING_SCALE = (0.5, 5.0)
RATING_STEP = 0.5

# Pseudo-count that shrinks movie and user effects towards zero.
LAMBDA = 4.83

# Shrinkage grids searched by cross-validation, from coarsest to finest.
LAMBDA_GRIDS = (
    (3.0, 4.0, 5.0, 6.0, 7.0),
    (4.5, 4.75, 5.0, 5.25, 5.5),
    (4.65, 4.75, 4.85, 4.95, 5.05),
)

# Holdout fraction, number of cross-validation folds, and random seed for all sampling.
HOLDOUT_SHARE = 0.1
FOLDS = 5
SEED = 1

# A model is accepted when its validation RMSE is below this threshold.
TARGET_RMSE = 0.8649
