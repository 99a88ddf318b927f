"""The warehouse load: transformations for each layer, and the jobs that write and publish them."""
