"""Reports on the subscription business. Each takes a `CleanLayer`, so it runs on an export or on a warehouse."""
