-- Rule violations among order lines.
WITH lines AS (
    SELECT
        l_orderkey,
        l_linenumber IS NULL
            OR l_shipdate IS NULL
            OR l_returnflag IS NULL
            OR l_extendedprice IS NULL AS NULL_VALUE,
        l_returnflag NOT IN ('A', 'N', 'R') AS INVALID_CATEGORY,
        l_extendedprice < 0 AS NEGATIVE_NUMBER,
        year(l_shipdate) NOT BETWEEN 1995 AND 2005 AS DATE_OUT_OF_RANGE,
        o_orderkey IS NULL AS MISSING_FK,
        l_shipdate::DATE < o_orderdate::DATE AS DATE_LOGIC_ERROR_DATES,
        l_linenumber IS NOT NULL AND row_number() OVER (PARTITION BY l_orderkey, l_linenumber) > 1 AS DUPLICATE
    FROM lineitem
    LEFT JOIN orders ON o_orderkey = l_orderkey
    -- A row of nulls keeps every issue type in the result if there are no lines.
    UNION ALL BY NAME
    SELECT NULL AS l_orderkey
)
SELECT
    issue_type,
    count(*) FILTER (broken) AS violations,
    min(l_orderkey) FILTER (broken) AS min_orderkey,
    max(l_orderkey) FILTER (broken) AS max_orderkey
FROM lines
UNPIVOT INCLUDE NULLS (broken FOR issue_type IN (COLUMNS(* EXCLUDE (l_orderkey))))
GROUP BY issue_type
