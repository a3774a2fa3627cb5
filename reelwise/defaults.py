"""Default parameters shared across the project."""

SEED = 42

MIN_STARS = 0.5
MAX_STARS = 5.0
LIKED_THRESHOLD = 4.0

MIN_RATINGS_PER_USER = 2
FOLDS = 3

NEIGHBOURS = 10
COMPONENTS = 50
# Prior weight in the Bayesian average: the global mean counts as this many extra ratings per movie.
PRIOR_RATINGS = 10.0

TOP_K = 10
NEGATIVES = 99

# Scores are compared at this many decimal places, so floating-point summation order does not affect rankings.
TIE_DIGITS = 9
