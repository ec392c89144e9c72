"""Multi-step jobs that read, build and write whole tables: the star-schema
refresh, the warehouse load and the loader-file export."""
