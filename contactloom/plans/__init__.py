"""The directory's business logic, as DataFrame transformations that publish no output."""
