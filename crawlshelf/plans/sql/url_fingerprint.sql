SELECT DISTINCT url, canonical_url, fingerprint FROM ${requests}
