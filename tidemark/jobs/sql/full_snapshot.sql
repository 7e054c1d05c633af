SELECT d AS extraction_date, id, name, type, metadata FROM data_sources, (VALUES (DATE '2023-11-01'), (DATE '2023-11-02')) t(d)
