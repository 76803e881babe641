"""Web archives packaged as ZIP files, in the WACZ layout: `archive/*.warc.gz` and `indexes/*.cdxj`."""
