"""Customer SCD2 history, backdated change detection and entity resolution."""
