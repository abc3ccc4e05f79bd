"""DuckDB SQL equivalents of the passenger jobs, run against the `passengers` view."""

from featurelab.sources.schemas import INPUTS

_NUMERIC_COLUMNS = ("age", "sibsp", "parch", "fare")

_CLEANED_CTE = """
tidy AS (
    SELECT * REPLACE (CASE WHEN isfinite(age) THEN age END AS age, CASE WHEN isfinite(fare) THEN fare END AS fare,
                      sibsp::DOUBLE AS sibsp, parch::DOUBLE AS parch),
           coalesce(sibsp = 0 AND parch = 0, false) AS alone,
           coalesce(regexp_extract(cabin, '^[A-G]'), '') AS deck,
           list_filter(string_split(regexp_replace(
               regexp_replace(coalesce(nullif(cabin, 'nan'), '0'), if(split = 'train', '[ABCEFG]', '[ABCEG]'), '', 'g'),
               '[DFT]', '0', 'g'), ' '), lambda token: token <> '') AS tokens
    FROM passengers
)"""

_CLASS_FLAGS = ", ".join(
    f"""if(pclass = {pclass}, 1, 0) AS {name}_class,
        if(pclass = {pclass} AND sex = 'female' AND age >= 12, 1, 0) AS {name}_class_woman,
        if(pclass = {pclass} AND age <= 12, 1, 0) AS {name}_class_child,
        if(pclass = {pclass} AND sex = 'male' AND age >= 12, 1, 0) AS {name}_class_man"""
    for pclass, name in enumerate(("first", "second", "third"), 1)
)

_MODEL_FLAGS = f"""
if(embarked = 'C', 1, 0) AS oh_c, if(embarked = 'Q', 1, 0) AS oh_q, if(embarked = 'S', 1, 0) AS oh_s,
alone::INT AS no_immediate_family,
if(alone AND sex = 'male', 1, 0) AS lone_male, if(alone AND sex = 'female', 1, 0) AS lone_female,
if(deck = '', 1, 0) AS no_deck_indicated,
if(regexp_full_match(tokens[1], '[0-9]*[13579]'), 1, 0) AS cabin_ps,
if(age <= 12, 1, 0) AS minor,
{_CLASS_FLAGS}"""

_FEATURES_CTE = f"""{_CLEANED_CTE},
filled AS (
    SELECT * REPLACE ({", ".join(f"coalesce({c}, median({c}) OVER (PARTITION BY split)) AS {c}" for c in _NUMERIC_COLUMNS)})
    FROM tidy
),
features AS (
    SELECT passenger_id, split, survived,
           (fare - min(fare) OVER list) / coalesce(nullif(max(fare) OVER list - min(fare) OVER list, 0), 1) AS fare,
           {_MODEL_FLAGS},
           age, sibsp, parch, if(sex = 'female', 1, 0) AS oh_female, if(sex = 'male', 1, 0) AS oh_male,
           {", ".join(f"if(deck = '{letter}', 1, 0) AS {letter.lower()}_deck" for letter in "ABCDEFG")}
    FROM filled WINDOW list AS (PARTITION BY split)
)"""

_CORRELATIONS_CTE = f"""{_FEATURES_CTE},
long AS (
    FROM (SELECT passenger_id, COLUMNS(* EXCLUDE (passenger_id, split))::DOUBLE
          FROM features WHERE split = 'train' AND survived IN (0, 1))
    UNPIVOT INCLUDE NULLS (value FOR feature IN (COLUMNS(* EXCLUDE passenger_id)))
),
correlations AS (
    SELECT a.feature AS feature_a, b.feature AS feature_b,
           CASE WHEN count(DISTINCT a.value + 0 * b.value) > 1 AND count(DISTINCT b.value + 0 * a.value) > 1
                THEN corr(a.value, b.value) END AS r
    FROM long a JOIN long b USING (passenger_id) GROUP BY 1, 2
)"""


def _fitted_statistics_cte(agg_exprs: str) -> str:
    return f"""{_CLEANED_CTE},
fitted AS (
    SELECT 'as_written' AS mode, * FROM tidy JOIN (SELECT split, {agg_exprs} FROM tidy GROUP BY split) USING (split)
    UNION ALL BY NAME
    FROM (SELECT 'standard' AS mode, * FROM tidy)
    JOIN (SELECT 'standard' AS mode, {agg_exprs} FROM tidy WHERE split = 'train') USING (mode)
)"""


FEATURE_EXPORT = f"""
WITH {_FEATURES_CTE}
SELECT * EXCLUDE (first_class, second_class, third_class, age, sibsp, parch, oh_female, oh_male,
                  a_deck, b_deck, c_deck, d_deck, e_deck, f_deck, g_deck)
FROM features"""

CORRELATION_MATRIX = f"WITH {_CORRELATIONS_CTE} SELECT * FROM correlations"

SURVIVAL_CORRELATION_RANKING = f"""
WITH {_CORRELATIONS_CTE}
SELECT feature_a AS feature, r, (row_number() OVER (ORDER BY round(r, 9) DESC NULLS LAST, feature_a))::INT AS rank
FROM correlations WHERE feature_b = 'survived'"""

FLAG_COUNTS = f"""
WITH {_FEATURES_CTE}
SELECT flag, value, count(*) AS n_passengers,
       (row_number() OVER (PARTITION BY flag ORDER BY count(*) DESC, value))::INT AS rank
FROM features UNPIVOT (value FOR flag IN (no_immediate_family, lone_male, lone_female, second_class_child))
WHERE split = 'train' GROUP BY flag, value"""

AGE_SEGMENTS = f"""
WITH {_FEATURES_CTE}
SELECT passenger_id, age, if(age <= 12, 1, 0) AS minor, if(age >= 60, 1, 0) AS senior,
       if(age <= 12 AND alone, 1, 0) AS lone_minor,
       if(age >= 60 AND alone AND sex = 'male', 1, 0) AS lone_male_senior,
       if(age >= 60 AND alone AND sex = 'female', 1, 0) AS lone_female_senior
FROM filled"""

CABIN_PARSING = f"""
WITH {_CLEANED_CTE}
SELECT passenger_id, deck,
       list_transform(tokens, lambda t: if(regexp_full_match(t, '[0-9]{{1,18}}'), try_cast(t AS BIGINT), NULL))
           AS numbers,
       coalesce(numbers[1], 0) AS first_number, coalesce(list_avg(numbers), 0) AS mean_number,
       (first_number % 2)::INT AS cabin_ps
FROM tidy"""

_ENCODED_COLUMNS = ("embarked", "sex", "deck", "pclass")
_LEVELS = ", ".join(
    f"(SELECT coalesce(list(DISTINCT {c} ORDER BY {c}), []) FROM tidy "
    f"WHERE split = 'train' AND {c} IS NOT NULL) AS all_{c}"
    for c in _ENCODED_COLUMNS
)

ONE_HOT = f"""
WITH {_CLEANED_CTE}
SELECT passenger_id, deck,
       {", ".join(f"list_transform(all_{c}, lambda level: if(level = {c}, 1, 0)) AS {c}_hot" for c in _ENCODED_COLUMNS)}
FROM (SELECT *, {_LEVELS} FROM tidy)"""

MEDIAN_IMPUTATION = f"""
WITH {_fitted_statistics_cte(", ".join(f"median({c}) AS mid_{c}" for c in _NUMERIC_COLUMNS))}
SELECT passenger_id, mode, {", ".join(f"coalesce({c}, mid_{c}) AS {c}" for c in _NUMERIC_COLUMNS)},
       {" + ".join(f"if(fitted.{c} IS NULL AND mid_{c} IS NOT NULL, 1, 0)" for c in _NUMERIC_COLUMNS)} AS n_filled
FROM fitted"""

_EXTENTS = ", ".join(
    f"min({c}) AS low_{c}, if(max({c}) = min({c}), 1, max({c}) - min({c})) AS span_{c}"
    for c in _NUMERIC_COLUMNS
)

MIN_MAX_SCALING = f"""
WITH {_fitted_statistics_cte(_EXTENTS)}
SELECT passenger_id, mode, {", ".join(f"({c} - low_{c}) / span_{c} AS {c}" for c in _NUMERIC_COLUMNS)},
       if(low_fare IS NULL, NULL, fitted.fare) AS fare_restored
FROM fitted"""

HEAD = """
SELECT (row_number() OVER (PARTITION BY split ORDER BY passenger_id))::INT AS position, *
FROM passengers QUALIFY position <= 20"""

CSV_ROUNDTRIP = f"""
SELECT * REPLACE (CASE WHEN isfinite(age) THEN age END AS age, CASE WHEN isfinite(fare) THEN fare END AS fare,
    {", ".join(f"nullif({c}, '') AS {c}" for c, dtype in INPUTS["passengers"].items() if dtype == "string")})
FROM passengers"""

PROFILE = " UNION ALL ".join(
    f"""SELECT split, '{name}' AS column_name, {position} AS position, '{dtype}' AS data_type, count(*) AS n_rows,
               count({f"if(isnan({name}), NULL, {name})" if dtype == "double" else name}) AS n_present,
               n_rows - n_present AS n_missing
        FROM passengers GROUP BY split"""
    for position, (name, dtype) in enumerate(
        field for field in INPUTS["passengers"].items() if field[0] != "split"
    )
)


SAVED_FOREST_PREDICTIONS = f"""
WITH RECURSIVE {_CLEANED_CTE},
filled AS (
    SELECT * REPLACE (coalesce(age, (SELECT median FROM forest_preparation WHERE feature = 'age')) AS age,
                      (SELECT coalesce((coalesce(fare, median) - minimum) / nullif(maximum - minimum, 0), 0)
                       FROM forest_preparation WHERE feature = 'fare') AS fare)
    FROM tidy WHERE split = 'test'
),
inputs AS MATERIALIZED (
    FROM (SELECT passenger_id, COLUMNS(* EXCLUDE passenger_id)::DOUBLE
          FROM (SELECT passenger_id, fare, {_MODEL_FLAGS} FROM filled))
    UNPIVOT (value FOR feature IN (COLUMNS(* EXCLUDE passenger_id)))
),
walk AS (
    SELECT passenger_id, tree, node FROM (SELECT passenger_id, 0::BIGINT AS node FROM filled)
    JOIN forest_nodes USING (node)
    UNION ALL
    SELECT passenger_id, tree, if(value <= threshold, left_node, right_node)
    FROM walk JOIN forest_nodes USING (tree, node) JOIN inputs USING (passenger_id, feature)
)
SELECT if(avg(p_survived) > 0.5, 1, 0) AS survived, passenger_id, avg(p_survived) AS probability
FROM walk JOIN forest_nodes USING (tree, node) WHERE feature = 'leaf' GROUP BY passenger_id"""

_NUMERIC_ENTRIES = " UNION ALL ".join(
    f"SELECT passenger_id, split, {index} AS place, {name} AS value FROM tidy"
    for index, name in enumerate(_NUMERIC_COLUMNS)
)
_CATEGORICAL_ENTRIES = " UNION ALL ".join(
    f"""SELECT passenger_id, split, {rank} AS rank, {"pclass" if name == "pclass" else 0} AS number,
               {name}::VARCHAR AS level FROM tidy WHERE {name} IS NOT NULL"""
    for rank, name in enumerate((*_ENCODED_COLUMNS, "ticket"))
)

SPARSE_VECTORS = f"""
WITH {_CLEANED_CTE},
numbers AS ({_NUMERIC_ENTRIES}),
levels AS ({_CATEGORICAL_ENTRIES}),
fitted AS (
    SELECT place, median(value) AS middle, min(value) AS low, coalesce(nullif(max(value) - low, 0), 1) AS span
    FROM numbers WHERE split = 'train' GROUP BY place
),
dictionary AS (
    SELECT *, 3 + row_number() OVER (ORDER BY rank, number, level) AS place
    FROM (SELECT DISTINCT rank, number, level FROM levels WHERE split = 'train')
),
cells AS (
    SELECT passenger_id, place, (coalesce(value, middle) - low) / span AS entry FROM numbers JOIN fitted USING (place)
    UNION ALL
    SELECT passenger_id, place, 1 FROM levels JOIN dictionary USING (rank, level)
)
SELECT passenger_id, split, 4 + (SELECT count(*) FROM dictionary) AS n_features,
       coalesce(list(place ORDER BY place) FILTER (entry <> 0), []) AS places,
       coalesce(list(entry ORDER BY place) FILTER (entry <> 0), []) AS entries
FROM tidy LEFT JOIN cells USING (passenger_id) GROUP BY passenger_id, split"""
