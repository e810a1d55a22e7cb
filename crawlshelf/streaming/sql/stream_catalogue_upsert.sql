SELECT * FROM ${catalogue_upsert}
