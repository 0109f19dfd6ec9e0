"""Web analytics tracking constants and fixed settings for the conversion model."""

# Custom dimension indexes: four are session-scoped and one is hit-scoped.
USER_ID_DIMENSION = 19
SEGMENT_DIMENSION = 2
INVESTOR_DIMENSION = 35
PORTFOLIO_DIMENSION = 36
SECTION_DIMENSION = 4
SESSION_DIMENSIONS = (
    SEGMENT_DIMENSION,
    USER_ID_DIMENSION,
    INVESTOR_DIMENSION,
    PORTFOLIO_DIMENSION,
)

# Tracking values for opening a fixed-term deposit, a third-party transfer,
# a completed operation and the investments section of the site.
CONVERSION_CATEGORY = "OP :: Constituir plazo fijo"
TRANSFER_CATEGORY = "OP :: Transferencias a terceros"
SUCCESS_ACTION = "Success"
INVESTMENTS_SECTION = "inversiones"

# The two funnel steps that precede a successful operation.
START_ACTION = "Start"
CONFIRM_ACTION = "Confirm"

# Raw profile values sent by the site, and defaults for missing values.
SEGMENT_CODES = {"MASIVO": 1, "EMINENT": 2}
OTHER_SEGMENT_CODE = 3
MISSING_SEGMENT = "NULL"
INVESTOR = "si"
NOT_INVESTOR = "no"
NO_HOLDINGS_TEXT = "sin tenencia"
NO_HOLDINGS_TOKEN = "sin_tenencia"

# Products that can appear in a portfolio. Each maps to a binary feature with a snake_case name.
PRODUCTS = (
    "acciones-ars",
    "plazos-fijos-usd",
    "plazos-fijos-ars",
    "bonos-usd",
    "bonos-ars",
    "fima-usd",
    "fima-ars",
    "cedears-ars",
    "cedears-usd",
)
PRODUCT_FEATURES = {product.replace("-", "_"): product for product in PRODUCTS}

# Numeric columns of the feature table, in schema order.
FEATURES = (
    "n_porfolios",
    *PRODUCT_FEATURES,
    "inversor",
    "user_type",
    "pf",
    "transferencias",
    "distinct_sections",
    "seccion_inversiones",
)

# Model input features, grouped by preprocessing step and listed in feature vector order.
SCALED_FEATURES = ("transferencias", "distinct_sections", "pf")
ENCODED_FEATURES = {"user_type": (*SEGMENT_CODES.values(), OTHER_SEGMENT_CODE)}
UNCHANGED_FEATURES = (
    "acciones_ars",
    "bonos_usd",
    "bonos_ars",
    "plazos_fijos_usd",
    "plazos_fijos_ars",
    "fima_usd",
    "fima_ars",
    "cedears_ars",
    "cedears_usd",
    "inversor",
    "seccion_inversiones",
)

# Model name template, formatted with the training date.
MODEL_NAME_FORMAT = "prefix-%s.pkl"

# Minimum probability for a user to be predicted to convert.
DECISION_THRESHOLD = 0.5

# Default seed for all random operations.
SEED = 42

# Messages returned when a lookup finds no score.
MISSING_ID_MESSAGE = "Please insert a user_id"
UNKNOWN_USER_MESSAGE = "No data about user "
