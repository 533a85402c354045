import pytest
from pyspark.sql import functions as F

from tessera.jobs import collections as jobs
from tessera.jobs import commerce as commerce_jobs
from tessera.jobs import staff as staff_jobs
from tessera.operators import documents as docs
from tessera.plans import collections as plan
from tessera.plans import commerce, staff
from tests.oracle import assert_same

CASES = {
    (jobs, "count_adult_users"): plan.COUNT_ADULT_USERS_SQL,
    (jobs, "top_cities_adults"): plan.TOP_CITIES_ADULTS_SQL,
    (jobs, "find_first_user"): plan.FIND_FIRST_USER_SQL,
    (jobs, "users_email_regex"): plan.USERS_EMAIL_REGEX_SQL,
    (jobs, "oldest_users"): plan.OLDEST_USERS_SQL,
    (jobs, "users_insert_docs"): plan.USERS_INSERT_DOCS_SQL,
    (jobs, "user_update_one"): plan.USER_UPDATE_ONE_SQL,
    (jobs, "users_update_many"): plan.USERS_UPDATE_MANY_SQL,
    (jobs, "users_increment_age"): plan.USERS_INCREMENT_AGE_SQL,
    (jobs, "users_push_hobby"): plan.USERS_PUSH_HOBBY_SQL,
    (jobs, "user_delete_one"): plan.USER_DELETE_ONE_SQL,
    (jobs, "users_delete_many"): plan.USERS_DELETE_MANY_SQL,
    (jobs, "users_unwind_addresses"): plan.USERS_UNWIND_ADDRESSES_SQL,
    (jobs, "user_facets"): plan.USER_FACETS_SQL,
    (jobs, "duplicate_emails"): plan.DUPLICATE_EMAILS_SQL,
    (jobs, "user_wishlist_products"): plan.USER_WISHLIST_PRODUCTS_SQL,
    (jobs, "users_json_roundtrip"): plan.USERS_JSON_ROUNDTRIP_SQL,
    (jobs, "users_snapshot_if_absent"): plan.USERS_SQL,
    (commerce_jobs, "category_product_names"): commerce.CATEGORY_PRODUCT_NAMES_SQL,
    (commerce_jobs, "category_price_stats"): commerce.CATEGORY_PRICE_STATS_SQL,
    (commerce_jobs, "inventory_value"): commerce.INVENTORY_VALUE_SQL,
    (commerce_jobs, "sales_by_region"): commerce.SALES_BY_REGION_SQL,
    (commerce_jobs, "sales_by_product"): commerce.SALES_BY_PRODUCT_SQL,
    (commerce_jobs, "best_sellers"): commerce.BEST_SELLERS_SQL,
    (commerce_jobs, "sales_by_category_region"): commerce.SALES_BY_CATEGORY_REGION_SQL,
    (staff_jobs, "department_summary"): staff.DEPARTMENT_SUMMARY_SQL,
    (staff_jobs, "salary_stats"): staff.SALARY_STATS_SQL,
    (staff_jobs, "employee_department_join"): staff.EMPLOYEE_DEPARTMENT_JOIN_SQL,
    (staff_jobs, "departments_with_employees"): staff.DEPARTMENTS_WITH_EMPLOYEES_SQL,
    (staff_jobs, "employee_collection_refresh"): staff.EMPLOYEE_COLLECTION_REFRESH_SQL,
}


@pytest.mark.parametrize("case", sorted(CASES, key=lambda c: c[1]), ids=lambda c: c[1])
@pytest.mark.parametrize("scale", ["root_small", "root_odd"])
def test_collection_query_equals_sql(spark, request, case, scale):
    module, name = case
    root = request.getfixturevalue(scale)
    assert_same(getattr(module, name)(spark, root), root, CASES[case])


@pytest.fixture()
def people(spark):
    return spark.createDataFrame(
        [("b", 30, "pending", None), ("a", None, "active", ["x"]), ("c", 20, "pending", ["reading"])],
        "_id string, age int, status string, hobbies array<string>",
    )


def test_single_document_ops_pick_smallest_id(people):
    updated = {r._id: r.age for r in docs.update_one(people, F.col("status") == "pending", {"age": F.lit(1)}).collect()}
    assert updated == {"a": None, "b": 1, "c": 20}
    assert {r._id for r in docs.delete_one(people, F.col("status") == "pending").collect()} == {"a", "c"}
    bumped = {r._id: r.age for r in docs.increment_field(people, F.col("status") == "active", "age").collect()}
    assert bumped["a"] == 1


def test_no_match_changes_nothing(people):
    same = docs.update_one(people, F.col("status") == "gone", {"age": F.lit(1)})
    assert sorted(map(tuple, same.collect())) == sorted(map(tuple, people.collect()))
    assert docs.delete_one(people, F.col("status") == "gone").count() == 3


def test_push_creates_and_repeats(people):
    pushed = {r._id: r.hobbies for r in docs.push_value(people, F.col("status") == "pending", "hobbies", "reading").collect()}
    assert pushed["b"] == ["reading"] and pushed["c"] == ["reading"]
    again = {r._id: r.hobbies for r in docs.push_value(people, F.col("_id") == "c", "hobbies", "reading").collect()}
    assert again["c"] == ["reading", "reading"]


def test_delete_many_keeps_absent_fields(people):
    assert {r._id for r in docs.delete_many(people, F.col("age") < 25).collect()} == {"a", "b"}


def test_snapshot_if_absent_keeps_first(spark, root_odd, scratch_dir):
    target = scratch_dir + "/users"
    first = jobs.users_snapshot_if_absent(spark, root_odd, out=target)
    n = first.count()
    second = jobs.users_snapshot_if_absent(spark, root_odd, out=target)
    assert second.count() == n
    assert second.where(F.col("status") == "young").count() == 0


def test_file_inventory_sums_sizes(spark, root_odd):
    import os

    inv = jobs.file_inventory(spark, root_odd).collect()
    names = {r.name for r in inv}
    assert "users.parquet" in names
    assert sum(r.size for r in inv) == sum(os.path.getsize(os.path.join(root_odd, f)) for f in os.listdir(root_odd))
    assert len({r.folder_bytes for r in inv}) == 1


def test_insert_keeps_new_fields(spark, people):
    new = spark.createDataFrame([("z", "gold")], "_id string, tier string")
    out = docs.insert_docs(people, new)
    assert out.columns == people.columns + ["tier"]
    rows = {r._id: r for r in out.collect()}
    assert rows["z"].tier == "gold" and rows["z"].age is None and rows["a"].tier is None


def test_facets_classify_branches(people):
    got = {(r.facet, r.value): r.n for r in docs.facets(people, status=F.col("status"), hobby=F.col("hobbies")).collect()}
    assert got == {("status", "pending"): 2, ("status", "active"): 1, ("hobby", "x"): 1, ("hobby", "reading"): 1}


def test_json_lines_roundtrip_keeps_rows(spark, people, scratch_dir):
    from tessera.sources.sinks import json_lines_roundtrip

    back = json_lines_roundtrip(people, scratch_dir + "/people")
    assert sorted(map(tuple, back.collect())) == sorted(map(tuple, people.collect()))


@pytest.mark.parametrize(
    "job",
    [commerce_jobs.sales_by_region, commerce_jobs.sales_by_product, staff_jobs.department_summary, staff_jobs.employee_department_join],
    ids=lambda f: f.__name__,
)
def test_published_tables_replace_earlier_output(spark, root_odd, scratch_dir, job):
    target = scratch_dir + "/out"
    first = job(spark, root_odd, out=target).count()
    assert job(spark, root_odd, out=target).count() == first
