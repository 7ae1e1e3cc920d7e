SELECT 'not_null' AS check_name, table_name, column_name, missing AS violations, 'error' AS severity
FROM (
    ${students/null_counts name=customer table=customer}
    UNION ALL ${students/null_counts name=orders table=orders}
    UNION ALL ${students/null_counts name=lineitem table=lineitem}
)
UNION ALL
SELECT 'non_negative', 'customer', 'c_acctbal', count(*), 'warn' FROM customer WHERE c_acctbal < 0
UNION ALL
SELECT 'non_negative', 'orders', 'o_totalprice', count(*), 'error'
FROM orders WHERE o_totalprice < 0
UNION ALL
SELECT 'non_negative', 'lineitem', 'l_quantity', count(*), 'error'
FROM lineitem WHERE l_quantity < 0
UNION ALL
SELECT 'non_negative', 'lineitem', 'l_extendedprice', count(*), 'error'
FROM lineitem WHERE l_extendedprice < 0
UNION ALL
SELECT 'foreign_key', 'orders', 'o_custkey', count(*), 'error'
FROM (SELECT o_custkey FROM orders EXCEPT SELECT c_custkey FROM customer)
UNION ALL
SELECT 'foreign_key', 'lineitem', 'l_orderkey', count(*), 'error'
FROM (SELECT l_orderkey FROM lineitem EXCEPT SELECT o_orderkey FROM orders)
