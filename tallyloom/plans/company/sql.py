"""DuckDB reference queries for the company results, independent of the Spark implementation."""

TYPED_DOCUMENTS_SQL = """
    SELECT doc_id, collection_name, coalesce(json_type(doc) = 'OBJECT', false) AS is_valid,
           CASE WHEN NOT is_project AND json_type(doc, 'name') = 'VARCHAR'
                THEN doc ->> 'name' END AS name,
           CASE WHEN is_employee AND json_type(doc, 'age') LIKE '%BIGINT'
                THEN TRY_CAST(doc ->> 'age' AS BIGINT) END AS age,
           CASE WHEN is_employee AND json_type(doc, 'salary') LIKE '%BIGINT'
                THEN TRY_CAST(doc ->> 'salary' AS BIGINT) END AS salary,
           CASE WHEN is_employee AND json_type(doc, 'department_id') = 'VARCHAR'
                THEN doc ->> 'department_id' END AS department_id,
           CASE WHEN is_project AND json_type(doc, 'title') = 'VARCHAR'
                THEN doc ->> 'title' END AS title,
           CASE WHEN is_project AND json_type(doc, 'employee_id') = 'VARCHAR'
                THEN doc ->> 'employee_id' END AS employee_id
    FROM (
        SELECT *, CASE WHEN json_valid(body) THEN body END AS doc,
               collection_name = 'employees' AS is_employee,
               collection_name = 'projects' AS is_project
        FROM company_docs WHERE collection_name IN ('departments', 'employees', 'projects')
    )"""

_COLLECTION_CTES = f"""
    documents AS ({TYPED_DOCUMENTS_SQL}),
    departments AS (SELECT * FROM documents WHERE collection_name = 'departments'),
    employees AS (SELECT * FROM documents WHERE collection_name = 'employees'),
    projects AS (SELECT * FROM documents WHERE collection_name = 'projects')"""

MAINTAINED_DOCUMENTS_SQL = f"""
    WITH {_COLLECTION_CTES}
    SELECT doc_id, collection_name,
           CASE WHEN doc_id = (SELECT min(doc_id) FROM departments WHERE name = 'PR')
                THEN 'Outreach' ELSE name END AS name,
           CASE WHEN doc_id = (SELECT min(doc_id) FROM employees WHERE name = 'Orvel Tanmisk')
                THEN 28 WHEN collection_name = 'employees' THEN coalesce(age, 0) + 1 END AS age,
           salary,
           nullif(department_id, (SELECT min(doc_id) FROM departments WHERE name = 'Audit'))
               AS department_id,
           title, employee_id
    FROM documents
    WHERE doc_id IS DISTINCT FROM (SELECT min(doc_id) FROM departments WHERE name = 'Audit')
      AND doc_id IS DISTINCT FROM (SELECT min(doc_id) FROM projects WHERE title = 'Harbor Ledger')
    UNION ALL
    SELECT 'new-project', 'projects', NULL, NULL, NULL, NULL, 'Lantern Survey', min(doc_id)
    FROM employees WHERE name = 'Izbeth Quorane' HAVING count(*) > 0
    UNION ALL
    SELECT 'new-employee', 'employees', 'Maudric Velsk', 29, NULL, min(doc_id), NULL, NULL
    FROM departments WHERE name = 'Logistics' HAVING count(*) > 0"""

EMPLOYEE_PAY_REPORT_SQL = f"""
    WITH {_COLLECTION_CTES}
    SELECT 'roster' AS section, e.doc_id AS employee_id, e.name AS employee_name, e.salary,
           d.name AS department_name
    FROM employees e JOIN departments d ON e.department_id = d.doc_id
    UNION ALL (
        SELECT 'top_paid', e.doc_id, e.name, e.salary, d.name
        FROM employees e LEFT JOIN departments d ON e.department_id = d.doc_id
        WHERE e.salary IS NOT NULL ORDER BY e.salary DESC, e.doc_id LIMIT 1
    )"""

PROJECT_RELATIONS_SQL = f"""
    WITH {_COLLECTION_CTES}
    SELECT p.doc_id AS project_id, p.title, e.name AS employee_name, d.name AS department_name
    FROM projects p
    LEFT JOIN employees e ON p.employee_id = e.doc_id
    LEFT JOIN departments d ON e.department_id = d.doc_id"""

NAMED_PARENT_CHILDREN_SQL = f"""
    WITH {_COLLECTION_CTES}
    SELECT 'projects_of_employee' AS relation, doc_id AS child_id, employee_id AS parent_id,
           title AS child_label
    FROM projects
    WHERE employee_id = (SELECT min(doc_id) FROM employees WHERE name = 'Orvel Tanmisk')
    UNION ALL
    SELECT 'employees_of_department', doc_id, department_id, name FROM employees
    WHERE department_id = (SELECT min(doc_id) FROM departments WHERE name = 'Logistics')"""

CHILD_COUNTS_SQL = f"""
    WITH {_COLLECTION_CTES}
    SELECT 'employees_per_department' AS relation, d.name AS parent_name, count(*) AS child_count
    FROM employees e JOIN departments d ON e.department_id = d.doc_id GROUP BY d.name
    UNION ALL
    SELECT 'projects_per_employee', e.name, count(*)
    FROM projects p JOIN employees e ON p.employee_id = e.doc_id GROUP BY e.name"""
