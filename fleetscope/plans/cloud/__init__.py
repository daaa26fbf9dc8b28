"""Jobs that compare existing and desired cloud resources and plan changes. Plans are returned as rows, not applied."""
