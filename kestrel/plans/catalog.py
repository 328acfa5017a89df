"""Catalogue and directory reports: films, casts, categories, renters and staff.

Lists that hold a whole group in one value (a film's cast, an actor's films, a country's
cities) are bounded by the data model: a few actors per film and a few dozen films per actor.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kestrel.functions.text import initial_capital, matches_glob, nfc, strip_unicode_space, unicode_lower
from kestrel.session import read_table, read_tables


def _catalogue(film: DataFrame, film_category: DataFrame, cast_names: DataFrame) -> DataFrame:
    cast = (cast_names.groupBy("film_id")
            .agg(F.array_join(F.array_sort(F.collect_list("name")), ", ").alias("actors")))
    return (film.select("film_id", "title", "description", "rental_rate", "length", "rating")
            .join(cast, "film_id")
            .join(film_category.select("film_id", "category"), "film_id")
            .select(F.col("film_id").alias("fid"), "title", "description", "category",
                    F.col("rental_rate").alias("price"), "length", "rating", "actors"))


def film_catalogue(film: DataFrame, film_category: DataFrame, film_actor: DataFrame,
                   actor: DataFrame, titlecase: bool = False) -> DataFrame:
    """One row per film and category with price, length, rating and the sorted cast list.

    Films without a cast or category drop out. With ``titlecase`` each first and last name is
    recased to an initial capital before the names are joined and sorted.
    """
    first, last = F.col("first_name"), F.col("last_name")
    if titlecase:
        first, last = initial_capital(first), initial_capital(last)
    names = (film_actor.select("actor_id", "film_id")
             .join(actor.select("actor_id", F.concat(first, F.lit(" "), last).alias("name")), "actor_id"))
    return _catalogue(film, film_category, names)


def film_list(spark: SparkSession, root: str) -> DataFrame:
    """Films by category with price, length, rating and the sorted cast as stored."""
    return film_catalogue(*read_tables(spark, root, "film", "film_category", "film_actor", "actor"))


def film_list_titlecase(spark: SparkSession, root: str) -> DataFrame:
    """The film catalogue with cast names recased to an initial capital."""
    return film_catalogue(*read_tables(spark, root, "film", "film_category", "film_actor", "actor"),
                          titlecase=True)


_FILM_LIST_TEMPLATE = """
WITH c AS (SELECT fa.film_id, string_agg({name}, ', ' ORDER BY {name}) AS actors
           FROM film_actor fa JOIN actor a ON a.actor_id = fa.actor_id GROUP BY fa.film_id)
SELECT f.film_id AS fid, f.title, f.description, fc.category, f.rental_rate AS price,
       f.length, f.rating, c.actors
FROM film f JOIN c ON c.film_id = f.film_id JOIN film_category fc ON fc.film_id = f.film_id
"""
FILM_LIST_SQL = _FILM_LIST_TEMPLATE.format(name="a.first_name || ' ' || a.last_name")
FILM_LIST_TITLECASE_SQL = _FILM_LIST_TEMPLATE.format(
    name="upper(substring(a.first_name, 1, 1)) || lower(substring(a.first_name, 2)) || ' ' || "
         "upper(substring(a.last_name, 1, 1)) || lower(substring(a.last_name, 2))")


def actor_film_info(actor: DataFrame, film_actor: DataFrame, film: DataFrame,
                    film_category: DataFrame) -> DataFrame:
    """Per actor: 'Category: TITLE, TITLE; Category: ...', categories and titles sorted.

    Parts are sorted by a (category, text) struct so that a category that prefixes another
    ('Action' and 'Action Hero') still sorts by name.
    """
    titled = (film_actor.select("actor_id", "film_id")
              .join(film.select("film_id", "title"), "film_id")
              .join(film_category.select("film_id", "category"), "film_id"))
    per_category = (titled.groupBy("actor_id", "category")
                    .agg(F.array_join(F.array_sort(F.collect_list("title")), ", ").alias("titles")))
    per_actor = (per_category.groupBy("actor_id")
                 .agg(F.array_sort(F.collect_list(F.struct("category", "titles"))).alias("parts"))
                 .select("actor_id", F.array_join(
                     F.transform("parts", lambda p: F.concat(p["category"], F.lit(": "), p["titles"])),
                     "; ").alias("film_info")))
    return (actor.select("actor_id", "first_name", "last_name")
            .join(per_actor, "actor_id", "left"))


def actor_info(spark: SparkSession, root: str) -> DataFrame:
    """Each actor's films grouped by category as one text."""
    return actor_film_info(*read_tables(spark, root, "actor", "film_actor", "film", "film_category"))


ACTOR_INFO_SQL = """
WITH t AS (SELECT fa.actor_id, fc.category, f.title
           FROM film_actor fa JOIN film f ON f.film_id = fa.film_id
           JOIN film_category fc ON fc.film_id = f.film_id),
     c AS (SELECT actor_id, category, category || ': ' || string_agg(title, ', ' ORDER BY title) AS part
           FROM t GROUP BY actor_id, category),
     a AS (SELECT actor_id, string_agg(part, '; ' ORDER BY category) AS film_info FROM c GROUP BY actor_id)
SELECT ac.actor_id, ac.first_name, ac.last_name, a.film_info
FROM actor ac LEFT JOIN a ON a.actor_id = ac.actor_id
"""


# ---------------------------------------------------------------- searches and filters

def search_rows(df: DataFrame, patterns_by_column: dict[str, list[str]], extra=None,
                ignore_case: bool = True) -> DataFrame:
    """Rows where any column contains any of its literal patterns, ANDed with ``extra``."""
    hits = None
    for column, patterns in patterns_by_column.items():
        value = F.lower(F.col(column)) if ignore_case else F.col(column)
        for p in patterns:
            hit = value.contains(p.lower() if ignore_case else p)
            hits = hit if hits is None else (hits | hit)
    cond = hits if extra is None else (hits & extra)
    return df.where(cond)


def find_films(film: DataFrame, title_patterns=("golden", "mirror"), description_patterns=("thunder",),
               min_rate: str = "1.00", ratings=("G", "PG")) -> DataFrame:
    """Films whose title or description contains a pattern (ignoring case), above a rate, in a rating list."""
    extra = (F.col("rental_rate") > F.lit(min_rate).cast("decimal(4,2)")) & F.col("rating").isin(*ratings)
    return (search_rows(film, {"title": list(title_patterns), "description": list(description_patterns)}, extra)
            .select("film_id", "title", "rating", "rental_rate"))


def search_films(spark: SparkSession, root: str) -> DataFrame:
    """Films matching 'golden' or 'mirror' in the title or 'thunder' in the description, rate above 1.00, rated G or PG."""
    return find_films(read_table(spark, root, "film"))


SEARCH_FILMS_SQL = """
SELECT film_id, title, rating, rental_rate FROM film
WHERE (contains(lower(title), 'golden') OR contains(lower(title), 'mirror')
       OR contains(lower(description), 'thunder'))
  AND rental_rate > 1.00 AND rating IN ('G', 'PG')
"""


def filter_glob(spark: SparkSession, root: str) -> DataFrame:
    """Films whose whole title matches the wildcard '*ER *', case-sensitively."""
    film = read_table(spark, root, "film")
    return film.where(matches_glob("title", "*ER *", case_sensitive=True)).select("film_id", "title")


FILTER_GLOB_SQL = "SELECT film_id, title FROM film WHERE title GLOB '*ER *'"

# Minimum viewer age per film rating, the lookup records of the rating join.
RATING_MIN_AGE = [("G", 0), ("PG", 8), ("PG-13", 13), ("R", 17), ("NC-17", 18)]


def rating_lookup_join(spark: SparkSession, root: str) -> DataFrame:
    """Films joined to the minimum viewer age of their rating."""
    lookup = spark.createDataFrame(RATING_MIN_AGE, "rating string, min_age int")
    # The lookup is a fixed five-row table defined in the program, so broadcasting it is safe.
    return (read_table(spark, root, "film").select("film_id", "rating")
            .join(F.broadcast(lookup), "rating").select("film_id", "rating", "min_age"))


RATING_LOOKUP_JOIN_SQL = """
SELECT f.film_id, f.rating, l.min_age
FROM film f JOIN (VALUES ('G', 0), ('PG', 8), ('PG-13', 13), ('R', 17), ('NC-17', 18)) l(rating, min_age)
  ON f.rating = l.rating
"""


def explode_array(df: DataFrame, key: str, column: str, name: str) -> DataFrame:
    """One row per element; none for an empty or NULL array; repeated elements repeat."""
    return df.select(key, F.explode(column).alias(name))


def explode_features(spark: SparkSession, root: str) -> DataFrame:
    """One row per special feature of each film."""
    return explode_array(read_table(spark, root, "film"), "film_id", "special_features", "feature")


EXPLODE_FEATURES_SQL = """
SELECT film_id, unnest(special_features) AS feature FROM film
"""


# ---------------------------------------------------------------- joins

def bridge_join(spark: SparkSession, root: str) -> DataFrame:
    """Actors to films through the cast link table; both ends must exist."""
    actor, film_actor, film = read_tables(spark, root, "actor", "film_actor", "film")
    return (film_actor.select("actor_id", "film_id")
            .join(actor.select("actor_id", "first_name", "last_name"), "actor_id")
            .join(film.select("film_id", "title"), "film_id")
            .select("actor_id", "first_name", "last_name", "film_id", "title"))


BRIDGE_JOIN_SQL = """
SELECT fa.actor_id, a.first_name, a.last_name, fa.film_id, f.title
FROM film_actor fa JOIN actor a ON a.actor_id = fa.actor_id JOIN film f ON f.film_id = fa.film_id
"""


def films_with_copies(film: DataFrame, inventory: DataFrame) -> DataFrame:
    """Every film with each of its copies, plus one row with NULL copy for films without any.

    Written as an inner join plus an anti join rather than a left outer join: the most stocked
    film holds a few percent of all copies, and adaptive execution can split a skewed key on
    either side of an inner join, but not on the inner side of an outer join.
    """
    films = film.select("film_id", "title")
    copies = inventory.select("film_id", "inventory_id", "store_id")
    matched = films.join(copies, "film_id")
    missing = (films.join(copies.select("film_id").distinct(), "film_id", "left_anti")
               .select("film_id", "title", F.lit(None).cast("bigint").alias("inventory_id"),
                       F.lit(None).cast("int").alias("store_id")))
    return matched.select("film_id", "title", "inventory_id", "store_id").unionByName(missing)


def left_join(spark: SparkSession, root: str) -> DataFrame:
    """Every film with each of its copies, and films without copies once with NULL copy."""
    return films_with_copies(*read_tables(spark, root, "film", "inventory"))


LEFT_JOIN_SQL = """
SELECT f.film_id, f.title, i.inventory_id, i.store_id
FROM film f LEFT JOIN inventory i ON i.film_id = f.film_id
"""


# ---------------------------------------------------------------- totals and lists

def column_total(spark: SparkSession, root: str) -> DataFrame:
    """Total running time of all films with a length."""
    return read_table(spark, root, "film").agg(F.sum("length").cast("bigint").alias("total"))


COLUMN_TOTAL_SQL = "SELECT CAST(SUM(length) AS BIGINT) AS total FROM film"


def group_concat(df: DataFrame, keys: list[str], value: str, sep: str = ",", distinct: bool = True,
                 name: str = "values") -> DataFrame:
    """Per key, the (distinct) values sorted by binary string order and joined with ``sep``."""
    agg = F.collect_set(value) if distinct else F.collect_list(value)
    return df.groupBy(*keys).agg(F.array_join(F.array_sort(agg), sep).alias(name))


def cities_by_country(city: DataFrame) -> DataFrame:
    """Per country, its distinct city names sorted and joined with ','."""
    out = group_concat(city, ["country_id"], "city", ",", True, "cities")
    names = city.groupBy("country_id").agg(F.min("country").alias("country"))
    return out.join(names, "country_id").select("country_id", "country", "cities")


def group_concat_cities(spark: SparkSession, root: str) -> DataFrame:
    """The sorted, de-duplicated city names of each country as one text."""
    return cities_by_country(read_table(spark, root, "city"))


GROUP_CONCAT_CITIES_SQL = """
SELECT country_id, MIN(country) AS country, string_agg(DISTINCT city, ',' ORDER BY city) AS cities
FROM city GROUP BY country_id
"""


# ---------------------------------------------------------------- directories

def renter_directory_report(renter: DataFrame, city: DataFrame) -> DataFrame:
    """Renters with full name, address, city, country, home store and an active note."""
    return (renter.join(city.select("city_id", "city", "country"), "city_id")
            .select(F.col("renter_id").alias("id"),
                    F.concat(F.col("first_name"), F.lit(" "), F.col("last_name")).alias("name"),
                    "address", F.col("postal_code").alias("zip_code"), "phone", "city", "country",
                    F.when(F.col("active"), F.lit("active")).otherwise(F.lit("")).alias("notes"),
                    F.col("store_id").alias("sid")))


def renter_directory(spark: SparkSession, root: str) -> DataFrame:
    """The renter directory; renters whose city is unknown drop out."""
    return renter_directory_report(*read_tables(spark, root, "renter", "city"))


RENTER_DIRECTORY_SQL = """
SELECT r.renter_id AS id, r.first_name || ' ' || r.last_name AS name, r.address,
       r.postal_code AS zip_code, r.phone, c.city, c.country,
       CASE WHEN r.active THEN 'active' ELSE '' END AS notes, r.store_id AS sid
FROM renter r JOIN city c ON c.city_id = r.city_id
"""


def staff_directory_report(staff: DataFrame, city: DataFrame) -> DataFrame:
    """Staff with full name, address, city, country and store."""
    return (staff.join(city.select("city_id", "city", "country"), "city_id")
            .select(F.col("staff_id").alias("id"),
                    F.concat(F.col("first_name"), F.lit(" "), F.col("last_name")).alias("name"),
                    "address", F.col("postal_code").alias("zip_code"), "phone", "city", "country",
                    F.col("store_id").alias("sid")))


def staff_directory(spark: SparkSession, root: str) -> DataFrame:
    """The staff directory; staff whose city is unknown drop out."""
    return staff_directory_report(*read_tables(spark, root, "staff", "city"))


STAFF_DIRECTORY_SQL = """
SELECT s.staff_id AS id, s.first_name || ' ' || s.last_name AS name, s.address,
       s.postal_code AS zip_code, s.phone, c.city, c.country, s.store_id AS sid
FROM staff s JOIN city c ON c.city_id = s.city_id
"""


def sort_rows(spark: SparkSession, root: str) -> DataFrame:
    """Renters by last name, first name and id, in binary string order."""
    return (read_table(spark, root, "renter").select("renter_id", "last_name", "first_name")
            .orderBy("last_name", "first_name", "renter_id"))


SORT_ROWS_SQL = "SELECT renter_id, last_name, first_name FROM renter ORDER BY last_name, first_name, renter_id"


# ---------------------------------------------------------------- duplicate renters

def match_key(c: str) -> F.Column:
    """Trimmed of surrounding white space, composed (NFC) and lower-cased."""
    return unicode_lower(nfc(strip_unicode_space(F.col(c))))


def duplicate_renters(renter: DataFrame) -> DataFrame:
    """Groups of renter records with the same normalised first name, last name and email."""
    keyed = renter.select("renter_id", match_key("first_name").alias("first_key"),
                          match_key("last_name").alias("last_key"), match_key("email").alias("email_key"))
    return (keyed.groupBy("first_key", "last_key", "email_key")
            .agg(F.array_sort(F.collect_list("renter_id")).alias("renter_ids"))
            .where(F.size("renter_ids") >= 2))


def renter_name_dedup(spark: SparkSession, root: str) -> DataFrame:
    """Groups of renter records for the same person written differently."""
    return duplicate_renters(read_table(spark, root, "renter"))


# ---------------------------------------------------------------- derived columns and flags

def film_cost_flags(spark: SparkSession, root: str, long_minutes: int = 120) -> DataFrame:
    """Per film: the rate doubled, the length squared and a 'long film' flag (strictly longer
    than ``long_minutes``); NULL lengths give NULL."""
    film = read_table(spark, root, "film").select("film_id", "rental_rate", "length")
    derived = film.withColumns({"double_rate": F.col("rental_rate") * 2,
                                "length_squared": F.col("length").cast("bigint") * F.col("length")})
    return derived.withColumn("long film", F.col("length") > long_minutes)


FILM_COST_FLAGS_SQL = """
SELECT film_id, rental_rate, length, rental_rate * 2 AS double_rate,
       CAST(length AS BIGINT) * length AS length_squared, length > 120 AS "long film"
FROM film
"""


RENTER_NAME_DEDUP_SQL = r"""
WITH k AS (SELECT renter_id,
                  lower(nfc_normalize(regexp_replace(first_name, '^\s+|\s+$', '', 'g'))) AS first_key,
                  lower(nfc_normalize(regexp_replace(last_name, '^\s+|\s+$', '', 'g'))) AS last_key,
                  lower(nfc_normalize(regexp_replace(email, '^\s+|\s+$', '', 'g'))) AS email_key
           FROM renter)
SELECT first_key, last_key, email_key, list(renter_id ORDER BY renter_id) AS renter_ids
FROM k GROUP BY first_key, last_key, email_key HAVING COUNT(*) >= 2
"""
