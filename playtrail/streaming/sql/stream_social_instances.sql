${social_instances_full}
