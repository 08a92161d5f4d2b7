-- Uses: manager_link_rows
SELECT code AS id, label AS fund FROM manager_link_rows WHERE row_pos > 0
