"""Document-collection jobs on the ``users`` and ``products`` collections:
queries, single- and multi-document updates and deletes, nested arrays,
facets, unique-index checks and export round trips.

Every mutation returns the whole next snapshot of the collection; callers
save it to a new location, never over the snapshot being read.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.operators import documents as docs
from tessera.operators.relational import count_where, find_one, join_id_array, top_groups

USER_FIELDS = ["_id", "name", "email", "age", "city", "status", "created_at", "hobbies", "addresses", "wishlist"]


def count_adult_users(users: DataFrame, min_age: int = 25) -> DataFrame:
    """Users aged ``min_age`` or more."""
    return count_where(users, F.col("age") >= min_age, "n")


def top_cities_adults(users: DataFrame, min_age: int = 25, k: int = 10) -> DataFrame:
    """The ``k`` cities with the most users aged ``min_age`` or more."""
    return top_groups(users, F.col("age") >= min_age, "city", k, "count")


def find_first_user(users: DataFrame, older_than: int = 25) -> DataFrame:
    """The user with the smallest id among those older than ``older_than``."""
    return find_one(users, F.col("age") > older_than, "_id").select(*USER_FIELDS)


def users_email_regex(users: DataFrame, pattern: str = "@example") -> DataFrame:
    """Users whose e-mail address contains ``pattern`` (case-sensitive)."""
    return users.where(F.col("email").contains(pattern)).select("_id", "name", "email")


def oldest_users(users: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` oldest users, NULL ages last, ties by id."""
    return users.orderBy(F.col("age").desc_nulls_last(), F.col("_id").asc()).limit(k).select("_id", "name", "email", "age")


NEW_USERS = [
    {"_id": "ffffffff0000000000000001", "name": "Ada Quill", "email": "ada@mail.test", "age": 28},
    {"_id": "ffffffff0000000000000002", "name": "Bo Reed", "email": "bo@mail.test"},
    {"_id": "ffffffff0000000000000003", "name": "Cy Lamb", "hobbies": ["chess"]},
]


def users_insert_docs(users: DataFrame, new_docs: list[dict] | None = None) -> DataFrame:
    """Insert documents that each carry their own subset of fields."""
    spark = users.sparkSession
    new = None
    for doc in new_docs or NEW_USERS:
        fields = list(doc)
        schema = ", ".join(f"`{f}` {users.schema[f].dataType.simpleString()}" for f in fields)
        one = spark.createDataFrame([tuple(doc[f] for f in fields)], schema)
        new = one if new is None else new.unionByName(one, allowMissingColumns=True)
    return docs.insert_docs(users, new)


def user_update_one(users: DataFrame) -> DataFrame:
    """The collection with the first pending user's age set to 29."""
    return docs.update_one(users, F.col("status") == "pending", {"age": F.lit(29)})


def users_update_many(users: DataFrame) -> DataFrame:
    """The collection with every user under 25 marked 'young'."""
    return docs.update_many(users, F.col("age") < 25, {"status": F.lit("young")})


def users_increment_age(users: DataFrame) -> DataFrame:
    """The collection with the first inactive user one year older."""
    return docs.increment_field(users, F.col("status") == "inactive", "age", 1)


def users_push_hobby(users: DataFrame) -> DataFrame:
    """The collection with 'reading' appended to the first active user's hobbies."""
    return docs.push_value(users, F.col("status") == "active", "hobbies", "reading")


def user_delete_one(users: DataFrame) -> DataFrame:
    """The collection without its first inactive user."""
    return docs.delete_one(users, F.col("status") == "inactive")


def users_delete_many(users: DataFrame) -> DataFrame:
    """The collection without users under 18; users without an age stay."""
    return docs.delete_many(users, F.col("age") < 18)


def users_unwind_addresses(users: DataFrame) -> DataFrame:
    """One row per address of each user, with its position."""
    return docs.unwind(users, "addresses", ["_id", "name"], "pos", "a").select(
        "_id", "name", "pos", F.col("a.street").alias("street"), F.col("a.city").alias("city")
    )


def user_facets(users: DataFrame) -> DataFrame:
    """User counts by status and city and hobby occurrences, in one pass."""
    return docs.facet_counts(users, {"status": F.col("status"), "city": F.col("city")}, {"hobby": F.col("hobbies")})


def duplicate_emails(users: DataFrame) -> DataFrame:
    """Users that would break a unique index on e-mail, with the keeper's id."""
    return docs.unique_violations(users, "email", "_id")


def user_wishlist_products(users: DataFrame, products: DataFrame) -> DataFrame:
    """Each wishlist entry resolved to its product."""
    catalog = products.select(F.col("_id").alias("product_id"), F.col("name").alias("product_name"), "price")
    resolved = join_id_array(users, "wishlist", catalog, "product_id", left_keep=[F.col("_id").alias("user_id")])
    return resolved.select("user_id", "pos", "product_id", "product_name", "price")


USERS_SQL = "SELECT _id, name, email, age, city, status, created_at, hobbies, addresses, wishlist FROM users"

COUNT_ADULT_USERS_SQL = "SELECT count(*) FILTER (WHERE age >= 25) AS n FROM users"

TOP_CITIES_ADULTS_SQL = """
SELECT city, count(*) AS count FROM users WHERE age >= 25 GROUP BY city
ORDER BY count DESC, city ASC NULLS FIRST LIMIT 10
"""

FIND_FIRST_USER_SQL = f"{USERS_SQL} WHERE age > 25 ORDER BY _id LIMIT 1"

USERS_EMAIL_REGEX_SQL = "SELECT _id, name, email FROM users WHERE contains(email, '@example')"

OLDEST_USERS_SQL = "SELECT _id, name, email, age FROM users ORDER BY age DESC NULLS LAST, _id LIMIT 10"

USERS_INSERT_DOCS_SQL = f"""
{USERS_SQL}
UNION ALL SELECT 'ffffffff0000000000000001', 'Ada Quill', 'ada@mail.test', 28, NULL, NULL, NULL, NULL, NULL, NULL
UNION ALL SELECT 'ffffffff0000000000000002', 'Bo Reed', 'bo@mail.test', NULL, NULL, NULL, NULL, NULL, NULL, NULL
UNION ALL SELECT 'ffffffff0000000000000003', 'Cy Lamb', NULL, NULL, NULL, NULL, NULL, ['chess'], NULL, NULL
"""

USER_UPDATE_ONE_SQL = """
SELECT _id, name, email,
       CASE WHEN _id = (SELECT min(_id) FROM users WHERE status = 'pending') THEN 29 ELSE age END AS age,
       city, status, created_at, hobbies, addresses, wishlist FROM users
"""

USERS_UPDATE_MANY_SQL = """
SELECT _id, name, email, age, city, CASE WHEN age < 25 THEN 'young' ELSE status END AS status,
       created_at, hobbies, addresses, wishlist FROM users
"""

USERS_INCREMENT_AGE_SQL = """
SELECT _id, name, email,
       CASE WHEN _id = (SELECT min(_id) FROM users WHERE status = 'inactive') THEN coalesce(age, 0) + 1 ELSE age END AS age,
       city, status, created_at, hobbies, addresses, wishlist FROM users
"""

USERS_PUSH_HOBBY_SQL = """
SELECT _id, name, email, age, city, status, created_at,
       CASE WHEN _id = (SELECT min(_id) FROM users WHERE status = 'active')
            THEN list_append(coalesce(hobbies, []::VARCHAR[]), 'reading') ELSE hobbies END AS hobbies,
       addresses, wishlist FROM users
"""

USER_DELETE_ONE_SQL = f"""
{USERS_SQL} WHERE _id IS DISTINCT FROM (SELECT min(_id) FROM users WHERE status = 'inactive')
"""

USERS_DELETE_MANY_SQL = f"{USERS_SQL} WHERE age IS NULL OR age >= 18"

USERS_UNWIND_ADDRESSES_SQL = """
SELECT _id, name, CAST(pos - 1 AS INT) AS pos, addresses[pos].street AS street, addresses[pos].city AS city
FROM (SELECT _id, name, addresses, unnest(range(1, len(addresses) + 1)) AS pos FROM users WHERE addresses IS NOT NULL)
"""

USER_FACETS_SQL = """
SELECT 'status' AS facet, status AS value, count(*) AS n FROM users GROUP BY status
UNION ALL SELECT 'city', city, count(*) FROM users GROUP BY city
UNION ALL SELECT 'hobby', h, count(*) FROM (SELECT unnest(hobbies) AS h FROM users) GROUP BY h
"""

DUPLICATE_EMAILS_SQL = """
SELECT u._id, u.email, k.keeper_id
FROM users u JOIN (SELECT email, min(_id) AS keeper_id FROM users WHERE email IS NOT NULL GROUP BY email HAVING count(*) > 1) k
  ON u.email = k.email
WHERE u._id <> k.keeper_id
"""

USER_WISHLIST_PRODUCTS_SQL = """
SELECT w.user_id, CAST(w.pos - 1 AS INT) AS pos, p._id AS product_id, p.name AS product_name, p.price
FROM (SELECT _id AS user_id, wishlist[i] AS pid, i AS pos
      FROM (SELECT _id, wishlist, unnest(range(1, len(wishlist) + 1)) AS i FROM users WHERE wishlist IS NOT NULL)) w
JOIN products p ON p._id = w.pid
"""

USERS_JSON_ROUNDTRIP_SQL = USERS_SQL
