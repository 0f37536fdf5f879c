SELECT * EXCLUDE (updated_second, exported_at) FROM ${flat_documents}
