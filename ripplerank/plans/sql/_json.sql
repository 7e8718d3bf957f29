CREATE OR REPLACE TEMP MACRO jobj(v) AS CASE WHEN json_valid(v) THEN json_type(v) = 'OBJECT' ELSE false END;
CREATE OR REPLACE TEMP MACRO jint(v, p) AS CASE WHEN jobj(v) AND json_type(v, p) IN ('BIGINT', 'UBIGINT') THEN TRY_CAST(json_extract(v, p)::VARCHAR AS BIGINT) END;
CREATE OR REPLACE TEMP MACRO jnum(v, p) AS CASE WHEN jobj(v) AND json_type(v, p) IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN TRY_CAST(json_extract(v, p)::VARCHAR AS DOUBLE) END;
CREATE OR REPLACE TEMP MACRO jstr(v, p) AS CASE WHEN jobj(v) AND json_type(v, p) = 'VARCHAR' THEN json_extract_string(v, p) END;
